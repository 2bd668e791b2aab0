"""Default date parameters for the queries."""

RUN_DATE = "2017-02-01"
LOAD_DATE = "2017-02-06"
REPORT_MONTH = "2017-01"
TRAINING_CUTOFF = "2017-01-01"
BACKFILL_RANGES = {
    "NASDAQ": ("2017-01-16", "2017-01-30"),
    "NYSE": ("2017-01-09", "2017-01-30"),
}
# Spool files arrive in two batches, split at this time. The bulk run covers CATCH_UP_RANGE, the daily run FINAL_DATE.
SECOND_WAVE_START = "2017-03-08 00:00:00"
CATCH_UP_RANGE = ("2017-02-06", "2017-03-13")
FINAL_DATE = "2017-03-14"
