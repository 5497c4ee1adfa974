"""Made-up texts with the oddities that corpora hold, and the words of a text by definition."""

from __future__ import annotations

import random
import re

ODD = [None, "", " \n\t", "one", "A b\x0bc  d\r\n", "a\x1cb \x1f c", "x y\u0085z", "é ΣΑΣ İI ß", "日本語 123 4５", "<|endoftext|>x", "w " * 400,
       "same line here\n" * 30, "🙂 ok", "x" * 5000]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(n: int, seed: int = 3) -> list[str | None]:
    """Odd texts, and others that share passages of varying length, some of them whole copies."""
    draw = random.Random(seed)
    passages = [" ".join(str(draw.randint(0, 99)) for _ in range(draw.randint(12, 70))) for _ in range(12)]
    made = []
    for _ in range(n):
        parts = []
        for _ in range(draw.randint(0, 5)):
            parts.append(" ".join(str(draw.randint(0, 9999)) for _ in range(draw.randint(0, 40))))
            if draw.random() < 0.5:
                parts.append(draw.choice(passages)[draw.randint(0, 30):])
        made.append(draw.choice([" ", " \n"]).join(parts))
    return [*ODD, *made, *made[: n // 8]]
