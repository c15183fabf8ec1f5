"""Where checkpoints go, and how large shuffles are dealt out."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ivrlake.session import ARROW_BYTES, ARROW_BYTES_CONF, FEWEST_TASKS, checkpoint_dir, checkpointed, fit_shuffles, shuffle_tasks, small_batches


def _session(master: str) -> SimpleNamespace:
    """A stand-in for a session that names no checkpoint folder."""
    folder = []
    context = SimpleNamespace(
        master=master, getConf=dict, setCheckpointDir=folder.append, getCheckpointDir=lambda: folder[-1] if folder else None
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": "/warehouse"})


def test_local_session_uses_the_warehouse():
    assert checkpoint_dir(_session("local[8]")) == "/warehouse/_checkpoints"


def test_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_session("yarn"))


class _Conf(dict):
    set = dict.__setitem__


def test_tasks_of_a_large_shuffle_stay_small():
    spark = SimpleNamespace(conf=_Conf({"spark.sql.shuffle.partitions": "8"}))
    fit_shuffles(spark, 400 << 20)
    assert shuffle_tasks(spark) == 400
    assert int(spark.conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 16 << 20


def test_a_task_size_set_by_the_user_stays():
    spark = SimpleNamespace(conf=_Conf({"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}))
    fit_shuffles(spark, 400 << 20)
    assert spark.conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "32m"


def test_a_checkpoint_of_few_rows_is_read_by_few_tasks(spark):
    kept = checkpointed(spark.range(0, 90, 1, 50))
    assert kept.rdd.getNumPartitions() == FEWEST_TASKS and sorted(r.id for r in kept.collect()) == list(range(90))
    assert checkpointed(spark.range(0, 60_000, 1, 50)).rdd.getNumPartitions() == 6


def test_batches_of_texts_are_small_unless_set(spark):
    session = spark.newSession()
    small_batches(session)
    assert session.conf.get(ARROW_BYTES_CONF) == str(ARROW_BYTES)
    session.conf.set(ARROW_BYTES_CONF, "1000000")
    small_batches(session)
    assert session.conf.get(ARROW_BYTES_CONF) == "1000000"
