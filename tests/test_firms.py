"""Tests for company entity resolution against an all-pairs reference, using synthetic names."""

import re
import unicodedata
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

from pyspark.sql.functions import col

from patentloom.model import REGISTRY_SCHEMAS
from patentloom.operators.firms import LEGAL_FORMS, name_key
from patentloom.plans.harmonizing import harmonize_companies
from patentloom.queries.companies import harmonize_company_names
from patentloom.sources.store import read_registry
from tests.compare import assert_rows_equal
from tests.tables import create_df, read_csv_output


def reference_name_key(name):
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    )
    words = re.findall(
        r"[^\W_]+", "".join(base_chars).replace(".", "").lower().replace("&", " and ")
    )
    while len(words) > 1 and words[-1] in LEGAL_FORMS:
        words.pop()
    return "".join(words)


def is_fuzzy_match(a, b):
    prefix_len = len(commonprefix([a, b]))
    within_one_edit = (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )
    return a == b or (min(len(a), len(b)) >= 10 and within_one_edit)


def create_registry_dfs(spark, companies, assignee_links=()):
    return [
        create_df(spark, *schema_and_rows)
        for schema_and_rows in zip(
            REGISTRY_SCHEMAS.values(), (companies, assignee_links)
        )
    ]


def test_name_key_normalizes_company_names(spark):
    expected = [
        ("Müller & Söhne G.m.b.H.", "mullerandsohne"),
        ("MÜLLER-and SOHNE Co., Ltd.", "mullerandsohne"),
        ("Co Ltd", "co"),
        ("Inc Cola Company 3", "inccolacompany3"),
        ("Tesa Cobalt", "tesacobalt"),
        ("東京 K.K.", "東京"),
        (" ... ", None),
        (None, None),
    ]
    names_df = create_df(spark, "name string", expected)
    assert_rows_equal(names_df.select("name", name_key(col("name"))), expected)


def test_transitive_matches_form_one_firm_with_distinct_patent_count(spark, tmp_path):
    companies = [
        (5, "Northlight Inc"),
        (3, "Northlights"),
        (9, "Northlighte"),
        (9, "Nortlighte"),
    ]
    companies += [
        (3, "Northlights"),
        (7, "Northligh"),
        (1, "ABC"),
        (2, "ABD"),
        (8, "a.b.c. LLC"),
    ]
    companies += [
        (4, None),
        (6, "!"),
        (10, "?"),
        (None, "ABC"),
        (11, "Nortlighter Ltd"),
    ]
    assignee_links = [
        (1, 5),
        (1, 3),
        (2, 11),
        (None, 7),
        (3, 8),
        (3, 8),
        (4, None),
        (5, 99),
    ]
    harmonize_companies(
        *create_registry_dfs(spark, [(77, "Earlier run")]), str(tmp_path)
    )
    result_df = harmonize_companies(
        *create_registry_dfs(spark, companies, assignee_links), str(tmp_path)
    )
    assert_rows_equal(
        result_df,
        [(company_id, 3, "Northlights", 2) for company_id in (3, 5, 9, 11)]
        + [(1, 1, "ABC", 1), (8, 1, "ABC", 1), (2, 2, "ABD", 0), (7, 7, "Northligh", 0)]
        + [(4, 4, None, 0), (6, 6, "!", 0), (10, 10, "?", 0)],
    )
    ranking = read_csv_output(tmp_path / "firm_ranking.csv")
    assert [row[0] for row in ranking] == [
        "firm_id",
        "3",
        "1",
        "2",
        "4",
        "6",
        "7",
        "10",
    ]


def test_empty_registry_returns_no_firms(spark, tmp_path):
    assert harmonize_companies(*create_registry_dfs(spark, []), str(tmp_path)).isEmpty()


def test_sample_registry_matches_all_pairs_reference(spark, larger_sample_dir):
    companies, assignee_links = (
        df.collect() for df in read_registry(spark, larger_sample_dir)
    )
    clusters = {
        company_id: {company_id}
        for company_id, _ in companies
        if company_id is not None
    }
    name_keys = {
        (company_id, reference_name_key(name or ""))
        for company_id, name in companies
        if company_id in clusters
    }
    for (a, a_key), (b, b_key) in combinations(name_keys, 2):
        if a_key and clusters[a] is not clusters[b] and is_fuzzy_match(a_key, b_key):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    patents_by_firm = defaultdict(set)
    for patent_id, company_id in assignee_links:
        if patent_id is not None and company_id in clusters:
            patents_by_firm[min(clusters[company_id])].add(patent_id)
    expected = [
        (company_id, min(ids), len(patents_by_firm[min(ids)]))
        for company_id, ids in clusters.items()
    ]
    assert_rows_equal(
        harmonize_company_names(spark, larger_sample_dir).drop("firm_name"), expected
    )
