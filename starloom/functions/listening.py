"""Table functions over plays, for use from SQL."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udtf

BREAK_MS = 30 * 60 * 1000


@arrow_udtf(returnType="userId string, day date, started long, ended long, plays long")
class ListeningRuns:
    """Runs of plays without a break of over 30 minutes from one start to the next.

    Takes ``(userId, day, ts)`` partitioned by user and day and ordered by ``ts``.  Only the
    run that is still open is kept between batches, so a busy day needs no more memory.
    """

    def __init__(self):
        self.key, self.open = None, None

    def eval(self, plays: pa.RecordBatch):
        if not plays.num_rows:
            return
        ts = plays.column("ts").to_numpy()
        self.key = plays.column("userId")[0], plays.column("day")[0]
        cuts = np.flatnonzero(np.diff(ts) > BREAK_MS) + 1
        first, after = np.append(0, cuts), np.append(cuts, len(ts))
        runs = [[int(ts[a]), int(ts[b - 1]), int(b - a)] for a, b in zip(first, after)]
        done = []
        if self.open:
            if runs[0][0] - self.open[1] > BREAK_MS:
                done.append(self.open)
            else:
                runs[0] = [self.open[0], runs[0][1], self.open[2] + runs[0][2]]
        self.open = runs.pop()
        if done or runs:
            yield self._table(done + runs)

    def terminate(self):
        if self.open:
            yield self._table([self.open])
        self.open = None

    def _table(self, runs: list[list[int]]) -> pa.Table:
        user, day = self.key
        started, ended, plays = (pa.array(list(c), pa.int64()) for c in zip(*runs))
        return pa.table({"userId": pa.array([user.as_py()] * len(runs), pa.string()),
                         "day": pa.array([day.as_py()] * len(runs), pa.date32()),
                         "started": started, "ended": ended, "plays": plays})
