"""Results must not change when tasks are lost half-way and run again."""

from __future__ import annotations

import uuid
from itertools import islice

import pytest
from pyspark import TaskContext

from basketline.llm import queries


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.archived_captures,
        queries.near_duplicate_groups,
        queries.suffix_tree_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_losing_the_first_attempt_of_every_batch_task_changes_nothing(
    spark, data_root, tmp_path, monkeypatch, query
):
    sample_dir = str(data_root / "sf0.001")
    frame_type = type(spark.range(0))
    expected = sorted(query(spark, sample_dir).collect())
    map_in_arrow = frame_type.mapInArrow

    def map_with_losses(rows, function, schema):
        def cut_off(batches):
            yield from islice(batches, 1)
            (tmp_path / uuid.uuid4().hex).touch()
            raise OSError("made-up loss")

        def lose_first_attempt(batches):
            task = TaskContext.get()
            if task.attemptNumber():
                return function(batches)
            # Some tasks are lost with their file still open, and the others after they have finished one.
            return (
                cut_off(function(batches))
                if task.partitionId() % 2
                else function(cut_off(batches))
            )

        return map_in_arrow(rows, lose_first_attempt, schema)

    monkeypatch.setattr(frame_type, "mapInArrow", map_with_losses)
    found = sorted(query(spark, sample_dir).collect())
    assert any(tmp_path.iterdir())
    assert list(map(list, found)) == [
        list(map(up_to_rounding, row)) for row in expected
    ]
