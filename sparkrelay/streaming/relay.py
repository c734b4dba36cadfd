"""Relaying messages from a user's source to a user's file sink, each exactly once."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from ..sinks.committed import CommittedFiles
from ..sources.custom import take_messages, taken_messages

log = logging.getLogger(__name__)


def relay_messages(spark: SparkSession, source, sink: CommittedFiles, work: str, attempts: int = 4,
                   batch_size: int = 1000) -> int:
    """Relay what ``source`` has to give now; the messages sent by this and all earlier runs on ``work``.

    Messages are stored under ``work`` as they are taken, and the stream's checkpoint says
    which of them the sink has committed.  So a run that was stopped anywhere is simply
    followed by another.  A failed stream is started up to ``attempts`` times.
    """
    take_messages(spark, source, f"{work}/taken", batch_size)
    for attempt in range(1, attempts + 1):
        query = (taken_messages(spark, f"{work}/taken", stream=True).writeStream.foreachBatch(sink)
                 .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
        try:
            query.awaitTermination()
            break
        except PySparkException as e:
            if attempt == attempts:
                raise
            log.warning("relay broke off, starting again: %s", str(e)[-500:])
    sent = sink.n_sent(spark)
    log.info("relay: %d messages sent over all runs", sent)
    return sent
