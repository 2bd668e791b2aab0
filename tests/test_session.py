"""Tests for checkpointing and scratch storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from barwright.operators.components import find_connected_components
from barwright.session import ScratchSpace, materialize, get_shared_dir, store
from tests.support import make_bar, collect_sorted_rows, table


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_mock_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


@pytest.mark.parametrize("keep", [materialize, store])
def test_materialized_rows_survive_source_table_overwrite(spark, market, keep):
    history_table = market.history()
    history_table.append(table(spark, [make_bar("A", "2017-01-03")]))
    materialized_df = keep(history_table.read())
    history_table.rewrite(table(spark, []), ["NYSE"])
    assert (
        collect_sorted_rows(history_table.read()),
        collect_sorted_rows(materialized_df),
    ) == ([], [make_bar("A", "2017-01-03")])


def test_intermediate_iteration_outputs_are_deleted_once_read(spark):
    edges_df = spark.range(40).selectExpr("id", "id + 1 AS next")
    with ScratchSpace(spark) as scratch:
        components_df = find_connected_components(edges_df, scratch)
        output_dir = Path(urlparse(components_df.inputFiles()[0]).path).parent
        assert collect_sorted_rows(components_df) == [
            (node, 0) for node in range(1, 41)
        ]
        assert list(output_dir.parent.iterdir()) == [output_dir]
    assert not output_dir.parent.exists()
