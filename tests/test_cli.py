"""The command line lists the jobs and runs one."""

from starmart.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"clean_orders", "monthly_growth", "conversion_by_channel", "sales_rebuild"} <= set(listed)
    assert set(listed) == set(jobs())


def test_run_one_job_to_parquet(spark, data_root, scratch):
    assert main(["run", "monthly_revenue", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
