"""Jobs that prepare the tables of a training corpus: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as
Parquet.  Jobs that need a vocabulary read it from the folder in the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.llm.bpe import encode_texts
from shipwake.llm.collocations import mine_collocations
from shipwake.llm.licenses import find_licences
from shipwake.llm.maintext import extract_main_text
from shipwake.llm.packing import pack_documents
from shipwake.llm.passages import remove_repeated_passages
from shipwake.llm.phrases import remove_earlier_strings
from shipwake.llm.quality import score_quality
from shipwake.llm.repetition import judge_repetition
from shipwake.llm.secrets import RULES, scan_files
from shipwake.llm.simhash import near_duplicate_groups
from shipwake.llm.topk import top_inner_products
from shipwake.llm.whitening import whiten
from shipwake.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the vocabulary of whole-word units that texts are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others most alike by integer inner product.

    Components are taken as floor(64 x).  Embeddings that are null or hold a
    null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, data_dir, "documents"), word_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, and whether each is good enough to train on."""
    documents = _table(spark, data_dir, "documents")
    return score_quality(documents, _table(spark, data_dir, "labels")).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of all documents, and which pass the rules on them."""
    return judge_repetition(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders by."""
    texts = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(texts, word_vocabulary(), decoded_column="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents declare, with the place and completeness of the notice."""
    return find_licences(_table(spark, data_dir, "documents"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that the corpus repeats."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unique_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    kept = remove_earlier_strings(_table(spark, data_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most, for vocabularies and topic labels."""
    return mine_collocations(_table(spark, data_dir, "documents"), longest=4, least=30, best=2000)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the eight directions of most variance, scaled to variance 1, one row per direction.

    Components are taken as floor(1024 x) + 100000.  Embeddings that are null or
    hold a component that is null, not finite or beyond 2 ** 30 take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**30))
    vectors = _table(spark, data_dir, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100000).alias("vector"))
    return whiten(vectors, components=8).select(
        "*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened", "part.explained", "identity_error")


def leaked_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Passwords, keys and tokens in all documents: their number, and where they stand.

    ``ledger`` keeps what was scanned for the next run; without it, everything is scanned.
    """
    found = scan_files(_table(spark, data_dir, "documents"), ledger or scratch_dir(spark, "secrets"), "doc_id")
    spans = lambda kinds: F.array_join(F.transform(F.filter("secrets", lambda x: x["kind"].isin(kinds)),
                                                   lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = ["assign", "access", "hex"]
    return found.select("doc_id", *map(number, base), F.sha2(spans(base), 256).alias("base_sha256"),
                        spans([rule.kind for rule in RULES]).alias("spans"))
