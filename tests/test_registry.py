"""First-wins registration on two keys, against a sequential model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipwake.operators import registry

CANDIDATE_SCHEMA = "first_seq bigint, ImoNumber bigint, MMSI bigint, ShipName string, broker_time timestamp"


def sequential(cands, existing=()):
    imos, mmsis = {e[0] for e in existing}, {e[1] for e in existing}
    out = []
    for seq, imo, mmsi in sorted(cands):
        if imo in imos or mmsi in mmsis:
            continue
        imos.add(imo)
        mmsis.add(mmsi)
        out.append(seq)
    return out


def accepted(spark, cands, existing=()):
    df = spark.createDataFrame([(s, i, m, "X", None) for s, i, m in cands], CANDIDATE_SCHEMA)
    ex = spark.createDataFrame(list(existing), "ImoNumber bigint, MMSI bigint") if existing else None
    return sorted(r.first_seq for r in registry.first_wins(df, ex).collect())


def test_refused_candidate_blocks_nothing(spark):
    assert accepted(spark, [(1, 1, 10), (2, 2, 10), (3, 2, 20)]) == [1, 3]


def test_existing_rows_hold_their_keys(spark):
    assert accepted(spark, [(1, 1, 10), (2, 2, 20), (3, 3, 30)], existing=[(1, 99), (50, 20)]) == [3]


def test_long_conflict_chain(spark):
    # Each candidate shares one key with the next: only every other one is accepted.
    chain = [(i, i // 2 + 1 if i % 2 else i // 2, (i + 1) // 2) for i in range(1, 13)]
    assert accepted(spark, chain) == sequential(chain)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6)), min_size=1, max_size=25))
def test_matches_sequential_inserts(spark, pairs):
    cands = [(i + 1, imo, mmsi) for i, (imo, mmsi) in enumerate(pairs)]
    assert accepted(spark, cands) == sequential(cands)


def test_ships_load_reasons_and_holders(spark):
    cands = spark.createDataFrame([
        (1, 7, 70, "A" * 101, None, 1.0, 2, 3),
        (2, 8, 80, "B", None, 1.0, 2, 3),
        (3, 8, 81, "C", None, 1.0, 2, 3),
        (4, 9, 80, "D", None, 1.0, 2, 3),
        (5, 8, 80, "B again", None, 1.0, 2, 3),
        (6, 1, 11, "E", None, 1.0, 2, 3),
    ], "first_seq bigint, ImoNumber bigint, MMSI bigint, ShipName string, broker_time timestamp, "
       "MaximumStaticDraught double, Length bigint, Width bigint")
    existing = spark.createDataFrame([(1, 10, "OLD", 1.0, 1.0, 1.0, None)],
                                     "ImoNumber bigint, MMSI bigint, ShipName string, MaximumStaticDraught double, "
                                     "Length double, Width double, timestamp timestamp")
    load = registry.ShipsLoad(cands, existing)
    assert sorted(r.first_seq for r in load.accepted.collect()) == [2]
    refused = {r.first_seq: (r.reason, r.holder_imo, r.holder_mmsi) for r in load.refused.collect()}
    assert refused == {1: ("name_too_long", None, None), 3: ("imo_taken", 8, 80), 4: ("mmsi_taken", 8, 80),
                       5: ("imo_taken", 8, 80), 6: ("imo_taken", 1, 10)}
    conflicts = {r.first_seq for r in load.conflicts().collect()}
    assert conflicts == {1, 3, 4, 6}
    table = {r.ImoNumber: r.source for r in load.table.collect()}
    assert table == {1: "existing", 8: "feed"}
    keys = {r.MMSI: r.since for r in load.registry_keys().collect()}
    assert keys == {10: None, 80: 2}


def test_name_of_exactly_100_characters_is_kept(spark):
    cands = spark.createDataFrame([(1, 5, 50, "N" * 100, None), (2, 6, 60, "N" * 101, None)], CANDIDATE_SCHEMA)
    cands = cands.withColumn("MaximumStaticDraught", F.lit(1.0)).withColumn("Length", F.lit(1)).withColumn("Width", F.lit(1))
    existing = cands.sparkSession.createDataFrame([], "ImoNumber bigint, MMSI bigint, ShipName string, "
                                                      "MaximumStaticDraught double, Length double, Width double, timestamp timestamp")
    load = registry.ShipsLoad(cands, existing)
    assert [r.first_seq for r in load.accepted.collect()] == [1]


def test_identity_chains_join_one_cluster(spark):
    from shipwake.operators.identity import identity_clusters

    # Made-up links: IMO 1-MMSI 10-IMO 2-MMSI 20-IMO 3 is one chain; IMO 9-MMSI 90 stands alone.
    links = spark.createDataFrame([(1, 10), (2, 10), (2, 20), (3, 20), (3, 20), (9, 90)], "ImoNumber bigint, MMSI bigint")
    got = [(r.cluster_id, list(r.imo_numbers), list(r.mmsis), r.n_messages) for r in identity_clusters(links).collect()]
    assert got == [(1, [1, 2, 3], [10, 20], 5)]


def test_rules_of_the_ships_table(spark):
    rows = [(1, 5, "A" * 100, None), (1, 5, "\U0001f6a2" * 101, "name_too_long"), (1, 5, "\U0001f6a2" * 60, None),
            (None, 5, None, "missing ImoNumber,ShipName"), (1, 1 << 31, "B", "mmsi_out_of_range"), (1, (1 << 31) - 1, "", None)]
    table = spark.createDataFrame(rows, "ImoNumber long, MMSI long, ShipName string, want string")
    got = table.select("want", registry.broken_table_rule().alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
