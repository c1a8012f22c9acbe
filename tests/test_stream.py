"""Stream scoring against reference SQL, the worked example, and the streaming jobs against
the batch result for several micro-batch splits, replays and restarts."""

import os
import shutil

import pandas as pd
import pytest
from reelrank.plans import stream
from tests.oracle import assert_same

CASES = [
    (stream.recent_ratings, stream.RECENT_RATINGS_SQL),
    (stream.stream_candidates, stream.STREAM_CANDIDATES_SQL),
    (stream.stream_scores, stream.STREAM_SCORES_SQL),
    (stream.stream_lists_batch, stream.STREAM_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, duck, job, sql):
    assert_same(job(spark, folder), duck, sql)


def _split_log(folder: str, target: str, parts: int) -> str:
    log = pd.read_parquet(os.path.join(folder, "rating_log.parquet")).sort_values("log_offset")
    os.makedirs(target, exist_ok=True)
    size = max(1, -(-len(log) // parts))
    for i in range(parts):
        log.iloc[i * size : (i + 1) * size].to_parquet(os.path.join(target, f"part-{i:03d}.parquet"), index=False)
    return target
