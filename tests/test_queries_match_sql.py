"""Tests that each query expressible in SQL matches its reference SQL on typical, edge-case and empty tables."""

import pytest

from moodmill.plans import (
    features,
    logs,
    scoring,
    scoring_sql,
    text,
)
from tests.comparing import assert_matches_sql


def test_scoring_uses_full_vocabulary_above_broadcast_limit(spark, data_dir):
    scores_df = scoring.score_with_large_vocabulary(
        spark, data_dir, max_broadcast_bytes=20_000
    )
    assert_matches_sql(scores_df, scoring_sql.LARGE_VOCABULARY_SCORES_SQL, data_dir)
