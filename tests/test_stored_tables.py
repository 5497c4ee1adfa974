"""Batch jobs that keep tables: a load adds only what is new, however the feed is split."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from shipwake.plans import batch
from shipwake.streaming.tables import EpochTable

JOBS = [batch.reject_malformed, batch.record_contract_rejects, batch.split_map_tiles, batch.publish_feed_by_type,
        batch.load_ships_table, batch.load_positions_table]


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def first_batches(spark, odd_dir, tmp_path_factory):
    """The tables with the first three batches of the feed."""
    folder = tmp_path_factory.mktemp("first") / "tables"
    folder.mkdir()
    for name in ("ship_register", "stored_positions", "watch_boxes"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", folder / f"{name}.parquet")
    spark.read.parquet(f"{odd_dir}/ais_feed.parquet").filter("batch_id < 3").write.parquet(f"{folder}/ais_feed.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_loads_add_only_new_batches(spark, odd_dir, first_batches, tmp_path, job):
    store = str(tmp_path)
    part = rows(job(spark, first_batches, store))
    whole = rows(job(spark, odd_dir, store))
    assert 0 < len(part) < len(whole)
    assert whole == rows(job(spark, odd_dir))
    assert whole == rows(job(spark, odd_dir, store)) == rows(job(spark, first_batches, store))


def test_quarantine_is_whole_whichever_job_loads_first(spark, odd_dir, tmp_path):
    store = str(tmp_path)
    batch.load_ships_table(spark, odd_dir, store)
    assert rows(batch.registry_quarantine(spark, odd_dir, store)) == rows(batch.registry_quarantine(spark, odd_dir))


def test_refused_rows_are_stored_beside_the_tables(spark, odd_dir, tmp_path):
    store = str(tmp_path)
    batch.load_positions_table(spark, odd_dir, store)
    orphans = EpochTable(spark, f"{store}/orphan_positions", batch.ORPHANS_TABLE).read()
    per_ship = orphans.groupBy("ShipMMSI").agg(F.count("*").alias("n_orphans"))
    assert rows(per_ship) == rows(batch.orphan_positions(spark, odd_dir).select("ShipMMSI", "n_orphans"))
    dropped = batch.registry_quarantine(spark, odd_dir, store)
    assert {r.stage for r in dropped.select("stage").distinct().collect()} >= {"imo", "batch_duplicate", "table"}
    batch.publish_feed_by_type(spark, odd_dir, store)
    rejected = EpochTable(spark, f"{store}/quarantine", "stage string, seq bigint, reason string").read()
    assert rows(rejected.select("seq", "reason").toDF("seq", "reject_reason")) == rows(batch.reject_malformed(spark, odd_dir))


def test_positions_are_stored_in_one_folder_per_tile(spark, odd_dir, tmp_path):
    tiles = batch.split_map_tiles(spark, odd_dir, str(tmp_path), n_tiles=6)
    folders = {p.name for p in (tmp_path / "positions_by_tile6").glob("epoch=*/tile6=*")}
    assert folders == {f"tile6={r.tile6}" for r in tiles.select("tile6").distinct().collect()}


def test_the_history_is_trimmed_by_whole_chunks_after_a_load(spark, odd_dir, tmp_path):
    whole = batch.load_positions_table(spark, odd_dir).count()
    assert batch.load_positions_table(spark, odd_dir, str(tmp_path), cap=whole - 1, chunk=50).count() == whole - 50


def test_replaced_versions_are_deleted(spark, tmp_path):
    table = EpochTable(spark, f"{tmp_path}/live", "n long")
    for epoch in range(8):
        table.write_version(spark.range(epoch).toDF("n"), epoch)
        table.write_version(spark.range(epoch).toDF("n"), epoch)
    assert table.epochs() == [5, 6, 7]
    assert table.latest().count() == 7 and table.latest(before=7).count() == 6
