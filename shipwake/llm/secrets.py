"""Finding secrets in every version of every file, and scanning each text once.

A text is known by its SHA-256 digest, however many files and versions hold it.
A ledger in shared storage lists which texts were scanned with which version of
which rule, and what was found.  A run scans only the pairs that the ledger lacks, so
a second run over the same files scans nothing, and a changed rule scans alone.
Findings are then joined back to all files by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwake.session import materialize
from shipwake.streaming.tables import EpochTable


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Texts without any of ``hints``, in lower case, can't match.  Raise
    ``version`` with any change, so that known texts are scanned again.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0
    hints: tuple[str, ...] = ()
    flags: re.RegexFlag = re.ASCII


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         ("passw", "secret", "token", "api"), re.ASCII | re.IGNORECASE),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----(?:[\r\n]+[A-Za-z0-9+/=]{16,})*", hints=("private key",)),
    Rule("code_host", 1, r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}|glpat-[A-Za-z0-9_-]{20,}", 
         hints=("ghp_", "gho_", "ghs_", "ghu_", "ghr_", "github_pat_", "glpat-")),
    Rule("chat", 1, r"xox[abeoprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    Rule("cloud_key", 1, r"AIza[A-Za-z0-9_-]{35}", hints=("aiza",)),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hints=("eyj",)),
    Rule("login_url", 1, r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{3,200}@[^\s/@]", hints=("://",)),
)

SCANS = "blob binary, rules array<string>"
FINDINGS = "blob binary, kind string, version int, start int, end int"


def find_spans(text: str, rule: Rule) -> Iterator[tuple[int, int]]:
    """Where a rule matches, as code points, end exclusive."""
    for match in re.finditer(rule.pattern, text, rule.flags):
        if len(match[rule.group]) >= rule.least:
            yield match.span()


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Matches in each text of the rules that its row names."""
    named = {f"{rule.kind}:{rule.version}": rule for rule in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, blob, wanted in zip(*(batch.column(c) for c in ("text", "blob", "rules"))):
                text = text.as_py()
                lowered = text.lower()
                for rule in map(named.__getitem__, wanted.as_py()):
                    if not rule.hints or any(hint in lowered for hint in rule.hints):
                        found += [(blob.as_py(), rule.kind, rule.version, *span) for span in find_spans(text, rule)]
            columns = zip(*found) if found else [()] * 5
            kinds = [pa.binary(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["blob", "kind", "version", "start", "end"])

    return texts.mapInArrow(scan, FINDINGS)


def scan_files(files: DataFrame, ledger: str, path_column: str = "path", text_column: str = "text",
               rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets in each row of ``files``, one version of a file's text, with ``ledger`` as memory.

    Returns the path, the text's digest as ``blob``, and ``secrets``: an array of
    (start, rule, kind, end) in that order, where rule is the place of the kind
    among ``rules``.  A null text is empty, and rows that repeat or lack a path are reported
    like others.  ``ledger`` is a folder that all executors can reach; its
    tables are made if need be.
    """
    spark = files.sparkSession
    scans = EpochTable(spark, f"{ledger}/scans", SCANS)
    findings = EpochTable(spark, f"{ledger}/findings", FINDINGS)
    texts = files.select(F.col(path_column).alias("path"), F.coalesce(text_column, F.lit("")).alias("text")) \
        .withColumn("blob", F.unhex(F.sha2("text", 256)))
    versions = materialize(texts.select("path", "blob"))
    current = F.array(*[F.lit(f"{rule.kind}:{rule.version}") for rule in rules])
    known = scans.read().select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    unseen = (versions.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left")
              .select("blob", "path", F.array_except(current, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
              .filter(F.size("rules") > 0))
    unseen = materialize(unseen)
    if not unseen.isEmpty():
        step = max(scans.epochs(), default=-1) + 1
        one = unseen.withColumnsRenamed({"blob": "one_blob", "path": "one_path"})
        fresh = texts.join(one, (texts["blob"] == one["one_blob"]) & texts["path"].eqNullSafe(one["one_path"]))
        findings.write(_scan(fresh.select("text", "blob", "rules"), rules).distinct(), step)
        scans.write(unseen.select("blob", "rules"), step)
    listed = {rule.kind: i for i, rule in enumerate(rules)}
    wanted = spark.createDataFrame([(i, r.kind, r.version) for i, r in enumerate(rules)], "rule int, kind string, version int")
    by_text = findings.read(among=scans.epochs()).join(F.broadcast(wanted), ["kind", "version"]).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", "kind", "end"))).alias("secrets"))
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    return versions.join(by_text, "blob", "left").select(
        F.col("path").alias(path_column), "blob", F.coalesce("secrets", none).alias("secrets"))
