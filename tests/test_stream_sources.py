"""A stream reads a table alike, whether it is one Parquet file or a folder of files, and whatever lies beside it."""

import shutil

import pytest

from loadgate.plans.reporting import chiller_excursions
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.streaming.orderlines import orderlines_stream_bronze

#: When a row was processed differs between two runs.
PROCESSED = ("IngestTimeStamp", "part_date")


@pytest.fixture(scope="module")
def in_folders(spark, data_root):
    folder = new_run_dir(spark, "tables")
    for name in ("reading_docs", "orderline_landing", "dictionary_entries", "type_map", "rule_suites"):
        table(spark, f"{data_root}/sf0.001", name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def beside_partitions(spark, data_root, tmp_path_factory):
    """Tables of one file each, next to a table in date folders and one in a plain folder."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("reading_docs", "orderline_landing", "dictionary_entries", "type_map", "rule_suites"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    history = table(spark, f"{data_root}/sf0.001", "orderline_landing")
    history.write.partitionBy("part_date").parquet(f"{folder}/history.parquet")
    history.write.parquet(f"{folder}/copy.parquet")
    return str(folder)


def test_file_in_a_folder_may_bear_the_name_of_its_table(spark, data_root, tmp_path):
    (tmp_path / "orderline_landing.parquet").mkdir()
    shutil.copyfile(f"{data_root}/sf0.001/orderline_landing.parquet",
                    tmp_path / "orderline_landing.parquet" / "orderline_landing.parquet")
    got = orderlines_stream_bronze(spark, str(tmp_path)).count()
    assert got and got == orderlines_stream_bronze(spark, f"{data_root}/sf0.001").count()
