"""What jobs write is found again by later applications, and changed inputs are read anew."""

import random
from txnrisk.plans.landing import  raw_transactions_upsert
from txnrisk.sources.tables import OUTPUT_SETTING, output_dir, output_root
from txnrisk.streaming.ingest import stream_raw_ingest


def test_output_root_is_used_as_given(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(OUTPUT_SETTING, f"{tmp_path}/")
    assert output_root(session) == output_root(session) == f"{tmp_path}/txnrisk"


def test_replaced_file_is_a_new_input(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    places = set()
    for rows in (3, 8):
        spark.range(rows).toPandas().to_parquet(path)
        places |= {output_dir(spark, "job", path), output_dir(spark, "job", path)}
    assert len(places) == 2
