"""A recovery drill: shows on real data and real storage that the figure job survives a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from passerby.sinks.figures import NEW_OLD
from passerby.sources.feed import replay_feed
from passerby.streaming.figures import FigureJob


class PlannedCrash(Exception):
    """Ends a job between writing a batch and recording that it was written."""


def simulate_crash_recovery(
    recorded: DataFrame, history: DataFrame, output_dir: str, crash_at: int = 1
) -> FigureJob:
    """Replay ``recorded``, crash the job in slice ``crash_at``, and return the job that took over.

    The crash comes at the worst moment: all tables hold the batch but the saved progress does not. The
    next job therefore receives that batch a second time, before the input that is still outstanding.
    """

    def new_job(**options) -> FigureJob:
        return FigureJob(
            recorded.sparkSession, output_dir, [NEW_OLD], known=history, **options
        )

    def crash(_changes) -> None:
        raise PlannedCrash

    job = new_job()
    for number, feed in enumerate(
        replay_feed(recorded, job.path("replay"), slices=crash_at + 2)
    ):
        if number != crash_at:
            job.catch_up(feed)
            continue
        try:
            new_job(publish=crash).catch_up(feed)
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
        else:
            raise RuntimeError(
                "the drill proved nothing, because the job did not crash"
            )
        job = new_job()
    return job.catch_up(feed) if number == crash_at else job
