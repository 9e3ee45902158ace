"""Capture Spark stage metrics: rows and bytes read, shuffled and written."""

from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    stages = []
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    stages.extend(map(context.statusStore().lastStageAttempt, stage_ids))
