"""Helpers for sending test batches to a streaming job."""

import itertools

from flowloom.streaming.runner import Pace
from tests.support import crash_when_moving_to, write_table


class BatchFeeder:
    """Send rows to a streaming job one batch at a time, restarting the job for each batch."""

    def __init__(self, spark, folder, table, start, pace=Pace(None), **settings):
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"
        self._files = (
            f"{folder}/inbox/{file_index}.parquet" for file_index in itertools.count()
        )
        self._table = table
        self._start = lambda: start(
            spark,
            f"{folder}/inbox",
            self.output,
            self.checkpoint,
            pace=pace,
            **settings,
        )

    def deliver(self, rows):
        """Write the rows to a new input file in reverse order and return its path."""
        path = next(self._files)
        write_table(path, self._table, reversed(rows))
        return path

    def run(self):
        self._start().awaitTermination()

    def send(self, rows, crash_at=None):
        self.deliver(rows)
        if crash_at:
            with crash_when_moving_to(crash_at):
                self.run()
        self.run()

    def send_in_order(self, rows, sort_columns, cuts=(0.3, 0.7), crash_at=None):
        """Sort the rows and send them in three batches, optionally injecting one crash in the second."""
        rows = sorted(rows, key=lambda row: [row[name] for name in sort_columns])
        first_end, second_end = (int(fraction * len(rows)) for fraction in cuts)
        self.send(rows[:first_end])
        self.send(rows[first_end:second_end], crash_at)
        self.send(rows[second_end:])
