import os

from quarry.operators import pages
from quarry.plans import corpus as corpus_plans


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_table_merge_job_stages_by_file_and_equals_latest_pages(spark, odd_tables):
    merged = corpus_plans.dump_page_merge(spark, odd_tables)
    assert _rows(merged.select(*pages.PAGE_COLUMNS)) == _rows(corpus_plans.dump_latest_pages(spark, odd_tables))
