"""Jobs that run at the same time over one input do not disturb each other."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from aerolake.plans import star


def test_star_schema_jobs_together(spark, data_root):
    source = f"{data_root}/sf0.001"
    flights = spark.read.parquet(f"{source}/flight_legs.parquet").count()
    jobs = [star.star_schema_build, star.gold_catalog_publish, star.flight_dim_job]
    with ThreadPoolExecutor(len(jobs)) as pool:
        built, published, dimension = pool.map(lambda job: job(spark, source).collect(), jobs)
    assert len(dimension) == flights
    for counts in (built, published):
        assert {r["table_name"]: r["row_count"] for r in counts}["dim_flight"] == flights
