"""Plan checks: Python only where pages are parsed, each page parsed once, pushdown."""

from firmkit.operators import pages as P
from firmkit.operators import results as Q
from firmkit.plans import jobs as J
from firmkit.plans import queries as q
from firmkit.sources import tables as S


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, data_dir):
    plan = plan_of(Q.clean_results(S.result_rows(spark, f"{data_dir}/sf0.001")))
    assert "EvalPython" not in plan
    plan = plan_of(Q.quality_audit(S.result_rows(spark, f"{data_dir}/sf0.001")))
    assert "EvalPython" not in plan


def test_one_parse_per_page_branch(spark, data_dir):
    pages = S.captured_pages(spark, f"{data_dir}/sf0.001")
    plan = plan_of(P.profile_records(pages)).split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1
    plan = plan_of(P.latest_page_facts(pages)).split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_html_is_not_shuffled_by_url(spark, data_dir, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = S.captured_pages(spark, f"{data_dir}/sf0.001")
        facts = P.latest_page_facts(pages, 4, pages.select("url").distinct())
        facts.collect()
        facts.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_url = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part and "hashpartitioning(url" in part]
    assert by_url and not any("html#" in part for part in by_url)


def test_profile_pages_are_chosen_before_the_parse(spark, data_dir):
    plan = plan_of(q.extraction_fill_rates(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[0]
    assert "/firma/" in plan[plan.index("ArrowEvalPython") :]


def test_scan_reads_only_needed_columns(spark, data_dir):
    rows = S.result_rows(spark, f"{data_dir}/sf0.001")
    df = Q.quality_audit(rows)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pib:string,naziv:string,telefon:string,kd:string>" in plan


def test_records_in_key_order(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    run = J.run_enrichment(spark, S.key_lines(spark, base), S.captured_pages(spark, base), scratch + "/r",
                           in_key_order=True)
    seqs = [r.seq for r in J.read_records(spark, run.records_path).collect()]
    assert seqs == sorted(seqs) and len(seqs) == run.ok


def test_page_scans_are_spread_alike(spark, data_dir):
    from firmkit.operators import pages as P

    pages = S.captured_pages(spark, f"{data_dir}/sf0.001")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df in (pages, pages.repartition(3 * partitions, "page_id")):
        assert S.spread(df).rdd.getNumPartitions() == P.parse_partitions(df) == partitions
    assert S.spread(pages, partitions=5).rdd.getNumPartitions() == 5


def test_repeated_keys_stay_spread(spark):
    from datetime import datetime

    from firmkit.operators import keys as K

    lines = [(i, f"file {i % 3}", i // 3, f"{i % 40:08d}", datetime(2024, 1, 1)) for i in range(60)]
    found = K.repeated_keys(K.read_keys(spark.createDataFrame(lines, "line_id long, batch_name string, line_no int, value string, submitted_at timestamp")))
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {tuple(r)[:3] for r in found.collect()} == {(f"{i:08d}", 2, 2) for i in range(20)}
