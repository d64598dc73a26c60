"""Tests for scoped session settings, size checks and concurrent actions."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest

from mortise.jobs.tables import load_table
from mortise.plans.sizing import fits_broadcast, is_large
from mortise.session import run_concurrently, scoped_settings
from mortise.sinks.scratch import get_shared_folder


def test_scoped_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError):
        with scoped_settings(
            spark, {"spark.sql.shuffle.partitions": 3, "spark.mortise.new": "x"}
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_size_checks_respect_broadcast_threshold(spark, sample_data):
    parcels = load_table(spark, str(sample_data / "sf0.1"), "parcels")
    assert fits_broadcast(parcels) and not is_large(parcels)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert not fits_broadcast(parcels)
        assert is_large(
            parcels.groupBy().count()
        ), "what counts is the input, not the result"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [1000, 1, 10]) == [
        1000,
        1,
        10,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_local_session_reuses_temp_shared_folder_without_modifying_conf():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_folder(session).path == get_shared_folder(session).path
    assert tempfile.gettempdir() in get_shared_folder(session).path and not session.conf
