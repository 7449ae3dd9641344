"""Tables stored as folders of part files, and tables with wrong columns."""

import shutil
from pathlib import Path

import pytest

from fgledger.jobs import checks, lookups
from fgledger.sources.shards import MissingShardError

from support import TABLES, data_dir


@pytest.fixture()
def folders(spark, work_dir):
    """A copy of the smallest tables in which receipts and return lines have several part files."""
    for table in TABLES:
        source = f"{data_dir('sf0.001')}/{table}.parquet"
        if table in ("asn_receipts", "dispatch_lines"):
            spark.read.parquet(source).repartition(3).write.parquet(f"{work_dir}/{table}.parquet")
        else:
            shutil.copy(source, work_dir)
    return work_dir


def test_repeated_items_repeat_no_receipts(spark, folders):
    before = {r.reason: r.receipts for r in checks.dropped_movement_reasons(spark, folders).collect()}
    listed = checks.quarantine_raw_receipts(spark, folders).count()
    items = Path(folders, "item_master.parquet")
    own = spark.read.parquet(str(items))
    own.union(own).write.parquet(f"{folders}/twice")
    items.unlink()
    shutil.copytree(f"{folders}/twice", items)
    assert {r.reason: r.receipts for r in checks.dropped_movement_reasons(spark, folders).collect()} == before
    assert sum(before.values()) == spark.read.parquet(f"{folders}/asn_receipts.parquet").count()
    assert checks.quarantine_raw_receipts(spark, folders).count() == listed


def test_a_missing_archive_fails_unless_skipped(spark, folders):
    lines = Path(folders, "asn_lines.parquet")
    spark.read.parquet(str(lines)).where("archive_shard is null or archive_shard != 'WH101'").write.parquet(f"{folders}/fewer")
    lines.unlink()
    shutil.copytree(f"{folders}/fewer", lines)
    with pytest.raises(MissingShardError, match="WH101"):
        lookups.read_archive_shards(spark, folders)
    assert lookups.read_archive_shards(spark, folders, on_missing="skip").count() > 0
