"""Decoding and ingestion jobs compared with SQL over a staged copy of the fully decoded messages."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import types as T

from tidemark.plans import decode_reports, oracle_sql, profile_history_jobs
from tidemark.plans.profiles import ACCOUNT_SCHEMA, ACCOUNT_TOPIC

from .compare import TABLES, norm

QUERIES = {
    "decode_messages": decode_reports.decode_messages_query,
    "decode_logical_types": decode_reports.decode_logical_types,
    "decode_collections": decode_reports.decode_collections,
    "decode_records_unions": decode_reports.decode_records_unions,
    "current_profiles": profile_history_jobs.current_profiles,
    "enrich_account_events": profile_history_jobs.enrich_account_events,
}
STATEMENTS = oracle_sql.statements_over_decoded()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def staged(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    out = tmp_path_factory.mktemp("decoded")
    decode_reports.decode_to_table_rows(spark, folder).write.parquet(str(out / "profiles"))
    accounts = decode_reports.decoded_log(spark, folder, T.StructType(ACCOUNT_SCHEMA.fields), ACCOUNT_TOPIC)
    accounts.drop("schema_id").write.parquet(str(out / "accounts"))
    profile_history_jobs.profile_states(spark, folder).write.parquet(str(out / "states"))
    return folder, out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_ingest_matches_sql(spark, staged, name):
    folder, out = staged
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.execute(f"CREATE VIEW decoded_profiles AS SELECT * FROM read_parquet('{out}/profiles/*.parquet')")
    con.execute(f"CREATE VIEW decoded_accounts AS SELECT * FROM read_parquet('{out}/accounts/*.parquet')")
    con.execute(f"CREATE VIEW decoded_states AS SELECT * FROM read_parquet('{out}/states/*.parquet')")
    want = Counter(tuple(norm(v) for v in r) for r in con.execute(STATEMENTS[name]).fetchall())
    got = Counter(tuple(norm(v) for v in r) for r in QUERIES[name](spark, folder).collect())
    assert not got - want and not want - got
