from pathlib import Path
from unittest.mock import Mock

import pytest

from samecar import cli, runtime
from tests.support import get_physical_plan, stored_steps


def test_materialize_writes_to_session_shared_dir(spark):
    first_file, *_ = runtime.materialize(spark.range(3)).inputFiles()
    assert runtime.get_shared_dir(spark).removeprefix("file:") in first_file


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)


def test_get_shared_dir_falls_back_to_temp_dir_in_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "local[2]"
    runtime.get_shared_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


@pytest.mark.parametrize("surplus", [0, 1])
def test_broadcasts_only_tables_within_row_limit(spark, settings, surplus):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = runtime.broadcast_if_small(
        spark.range(3), runtime.BROADCAST_ROW_LIMIT + surplus
    )
    joined_df = spark.range(9).join(lookup_df, "id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == (surplus == 0)


def test_task_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        runtime.task_count(spark, workload, 10, 1000)
        for workload in (0, 10, 1000, 10**6)
    ] == [1, 1, cores, 1000]


def test_every_job_is_a_documented_subcommand():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.discover_jobs())
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["ingest_csv_tree"])


def test_iteration_cleans_up_only_its_own_temporary_and_superseded_checkpoints(spark):
    with stored_steps(spark) as remaining_checkpoints:
        df = initial_df = runtime.materialize(spark.range(2))
        checkpoint = runtime.IterationCheckpoint(spark)
        for _ in range(2):
            with runtime.passing_steps(spark):
                df = checkpoint.replace(runtime.materialize(df).union(initial_df))
    assert (
        sorted(map(len, remaining_checkpoints))
        == [initial_df.count(), df.count()]
        == [2, 6]
    )
