"""Jobs against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from wortwerk.plans import dictionary, slice_catalogue, trends
from wortwerk.plans.reference_sql import reference_sql

JOBS = {
    "weekly_smoothed_trend": trends.weekly_smoothed_trend,
    "search_simple": trends.search_simple,
    "search_wildcard": trends.search_wildcard,
    "tag_trigram_trend": trends.tag_trigram_trend,
    "build_norms": trends.build_norms,
    "build_form_lookup": trends.build_form_lookup,
    "available_years": trends.available_years,
    "build_doc_sizes": slice_catalogue.build_doc_sizes,
    "slice_corpus": slice_catalogue.slice_corpus,
    "build_basic_stats": slice_catalogue.build_basic_stats,
    "build_frequencies": slice_catalogue.build_frequencies,
    "join_metadata": slice_catalogue.join_metadata,
    "lexicon_search": dictionary.lexicon_search,
    "lexicon_syllable_search": dictionary.lexicon_syllable_search,
    "lexicon_regex_search": dictionary.lexicon_regex_search,
    "lexicon_source_scope": dictionary.lexicon_source_scope,
    "capped_hits": dictionary.capped_hits,
    "strip_suffix": dictionary.strip_suffix,
}


PARTIAL = {"build_cooccurrences_all"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cooccurrences_of_whole_corpus(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    df = slice_catalogue.build_cooccurrences(spark, base, ("all",))
    cols, expected = duckdb_rows(base, reference_sql("build_cooccurrences_all"))
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""
