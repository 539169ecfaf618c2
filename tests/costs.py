"""Job I/O and shuffle metrics, read from counters in the driver JVM."""


def sum_byte_counters(spark, *counters):
    storage_stats = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    return sum(map(storage_stats.getLong, counters))


def count_shuffled_rows(spark, job):
    """Run ``job()`` and return the total number of shuffle records written by its stages."""
    sc = spark._jsc.sc()
    status_store = spark._jsc.sc().statusStore()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_stage_ids = (
        stage_id
        for stage_id in stage_ids
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )
