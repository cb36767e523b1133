"""Past months are summarised in groups, and stored steps leave no shuffle files. All reviews are made up."""

import datetime as dt

from feedback_digest.plans import run_jobs
from feedback_digest.sources.tables import stored
from tables_by_hand import review, write_tables


def test_months_in_groups_give_the_same_summaries(spark, tmp_path):
    assert run_jobs.month_groups({0: 3, 2: 4, 1: 5, 3: 20, 4: 1}, 8) == [[0, 1], [2], [3], [4]]
    assert run_jobs.month_groups({}, 8) == []
    rows = [review(n, sku="AB"[n % 2], rating=1 + n % 5, day=dt.date(2022, 2, 1) + dt.timedelta(n), user=n,
                   at=dt.datetime(2022, 2, 2) + dt.timedelta(n), comment=f"parfum numéro{'abcdefg'[n % 7]} agréable")
            for n in range(100)]
    folder = write_tables(spark, tmp_path / "t", reviews=rows, product_list=[{"line_no": 1, "line": "A"}, {"line_no": 2, "line": "B"}])
    together, apart = (run_jobs.backfill_monthly_summaries(spark, folder, last=dt.date(2022, 5, 31), at_once=most)
                       .orderBy("sku", "summary_date").collect() for most in (1_000_000, 1))
    assert together == apart and len({r.summary_date for r in apart}) > 2


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {files.apply(k).getName() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_")}

    before = shuffles()
    assert stored(spark.range(1000).repartition(4, "id"), "shuffled").count() == 1000
    assert not {name for name in shuffles() - before if name.endswith(".data") and disk.getFile(name).length() > 1000}
