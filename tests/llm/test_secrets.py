"""Secret scans against plain matching, and what the ledger saves.  All secrets here are made up."""

from __future__ import annotations

import dataclasses
import re

import pytest

from shipwake.llm.secrets import RULES, SCANS, scan_files
from shipwake.streaming.tables import EpochTable

TEXTS = [
    None, "", "nothing here", "password = hunter22 and token:abc", "secret=token:abcdefgh", "PASSWD: 'a.b/c_d=' apikey=\"zzzzzz\"",
    "x AKIA" + "Z9" * 9 + " AKIASHORT", "deadbeef" * 3 + "g" + "0" * 23 + " " + "F" * 30, "é日本🙂 api_key=abcdef0123456789abcdef01",
    "paſsword=hunter22 toKen=hunter22", "ghp_" + "a1" * 18, "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab1+" * 16 + "\n-----END",
    "see https://user:pa55word@host.example/x", "word " * 20000 + "secret=abcdef" + " 0" * 9000,
]


def plain(text):
    """Base kinds by definition: all leftmost matches, then those that are long enough."""
    text = text or ""
    found = [("assign", m) for m in re.finditer(
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return [(kind, m.start(), m.end()) for kind, m in sorted(found, key=lambda f: (f[1].start(), order.index(f[0])))]


@pytest.fixture()
def files(spark):
    rows = [(f"f{i}", t, "x") for i, t in enumerate(TEXTS)] + [(f"copy{i % 7}", TEXTS[3], "x") for i in range(40)]
    return spark.createDataFrame([*rows, (None, TEXTS[6], "x"), ("f4", "an older version, token=123456", "x")],
                                 "path string, text string, blob string").repartition(3)


def test_findings_equal_plain_matching(spark, files, tmp_path):
    got = scan_files(files, str(tmp_path / "ledger"))
    assert got.count() == files.count()
    texts = {(r.path, i): r.text for i, r in enumerate(files.collect())}
    base = lambda secrets: [(s.kind, s.start, s.end) for s in secrets if s.kind in ("assign", "access", "hex")]
    assert sorted((str(r.path), base(r.secrets)) for r in got.collect()) == sorted((str(p), plain(t)) for (p, _), t in texts.items())
    kinds = {s.kind for r in got.collect() for s in r.secrets}
    assert {"code_host", "private_key", "login_url"} <= kinds


def test_ledger_scans_only_what_is_new(spark, files, tmp_path):
    ledger = str(tmp_path / "ledger")
    scanned = lambda: sorted(len(r.rules) for r in EpochTable(spark, f"{ledger}/scans", SCANS).read().collect())
    first = sorted(map(str, scan_files(files, ledger).collect()))
    assert scanned() == [len(RULES)] * (len(TEXTS))  # null and empty are one text, and one file has an older version
    assert sorted(map(str, scan_files(files, ledger).collect())) == first
    assert len(scanned()) == len(TEXTS)
    stricter = [dataclasses.replace(r, version=2, least=40) if r.kind == "hex" else r for r in RULES]
    again = scan_files(files.union(spark.createDataFrame([("new", "token=987654", "")], files.schema)), ledger, rules=stricter)
    assert scanned() == [1] * len(TEXTS) + [len(RULES)] * (len(TEXTS) + 1)
    assert not any(s.kind == "hex" for r in again.collect() for s in r.secrets)


def test_no_files(spark, files, tmp_path):
    assert scan_files(files.limit(0), str(tmp_path / "ledger")).collect() == []
