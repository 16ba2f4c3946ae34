"""Tests for text models, evaluated on held-out patents. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

from patentloom.operators import text_models
from patentloom.operators.extract import TOPICS
from patentloom.plans.themes import map_themes
from patentloom.queries import text_models as queries
from tests.compare import assert_rows_equal
from tests.settings import using_settings
from tests.tables import create_df

VOCABULARY = {
    "C": "acid ester polymer solvent catalyst resin".split(),
    "H": "antenna circuit diode voltage signal relay".split(),
}
OLD, NEW = "2019-12-31", "2020-01-01"


def sources(spark, patents, abstracts=(), cpc_codes=()):
    """Create the bulk patent, abstract and CPC DataFrames. ``patents`` are ``(patent_id, date, title)``."""
    records = [
        (patent_id, None, patent_date, title)
        for patent_id, patent_date, title in patents
    ]
    return (
        create_df(spark, "bulk_patents", records),
        create_df(spark, "bulk_abstracts", abstracts),
        create_df(spark, "bulk_cpc", cpc_codes),
    )


def title(section, seed):
    return " ".join(random.Random(seed).sample(VOCABULARY[section], 4))


def test_trains_on_labelled_patents_before_cutoff_and_predicts_the_rest(spark):
    patents = [(f"{s}{n}", OLD, title(s, n)) for s in "CH" for n in range(10)]
    cpc_codes = [(patent_id, 0, patent_id[0]) for patent_id, _, _ in patents]
    patents += [
        ("C0", NEW, "acid"),
        ("new", NEW, "Diode RELAY"),
        ("undated", "soon", "ester"),
    ]
    patents += [
        ("unlabelled", OLD, "resin"),
        ("wordless", NEW, None),
        ("long", NEW, ""),
    ]
    cpc_codes += [
        ("new", 0, "H"),
        ("new", 0, "B"),
        ("new", 1, "A"),
        ("undated", 0, "C"),
    ]
    cpc_codes += [
        ("unlabelled", 0, "Y"),
        ("unlabelled", 0, "c"),
        ("unlabelled", None, "C"),
    ]
    abstracts = [("long", "- " * 20_000 + "voltage"), ("no such patent", "acid")]

    predictions = text_models.predict_patent_section(
        *sources(spark, patents, abstracts, cpc_codes)
    )
    assert predictions.filter("confidence BETWEEN 0.5 AND 1").count() == 5
    assert_rows_equal(
        predictions.drop("confidence"),
        [
            ("new", "B", "H"),
            ("undated", "C", "C"),
            ("unlabelled", None, "C"),
            ("wordless", None, "C"),
            ("long", None, "H"),
        ],
    )


def test_predictions_are_null_without_training_data(spark):
    predictions = text_models.predict_patent_section(
        *sources(spark, [("1", NEW, "acid")], [], [("1", 0, "C")])
    )
    assert_rows_equal(predictions, [("1", "C", None, None)])


def test_trains_on_single_patent_without_text(spark):
    inputs = sources(spark, [("1", OLD, None), ("2", NEW, "acid")], [], [("1", 0, "G")])
    assert_rows_equal(
        text_models.predict_patent_section(*inputs), [("2", None, "G", 1.0)]
    )


def test_out_of_time_section_accuracy_on_sample_data(spark, larger_sample_dir):
    rows = queries.predict_patent_section(spark, larger_sample_dir).dropna().collect()
    assert (
        sum(row.actual_section == row.predicted_section for row in rows) / len(rows)
        >= 0.8
    )


def test_themes_cluster_by_vocabulary_and_group_identical_texts(spark):
    patents = [(f"{s}{n}", NEW, title(s, n)) for s in "CH" for n in range(20)]
    patents += [("twin", NEW, title("C", 0))] * 3 + [
        ("none", NEW, None),
        ("blank", NEW, " "),
    ]
    cpc_codes = [(patent_id, 1, "C") for patent_id, _, _ in patents] + [
        ("no such patent", 0, "C")
    ]
    cpc_codes += [
        ("twin", 0, "H", "H04L"),
        ("twin", 0, "B", "B01J"),
        ("twin", 0, "A", None),
    ]
    inputs = sources(spark, [*patents, ("other topic", NEW, "acid")], [], cpc_codes)

    rows = text_models.patent_themes(*inputs, TOPICS["chemistry"], themes=3).collect()
    theme_by_id = {row.patent_id: row.theme for row in rows}
    assert len(rows) == 43 and set(theme_by_id.values()) <= {0, 1, 2}
    assert (
        theme_by_id["twin"] == theme_by_id["C0"]
        and theme_by_id["none"] == theme_by_id["blank"]
    )
    assert not {theme_by_id[f"C{n}"] for n in range(20)} & {
        theme_by_id[f"H{n}"] for n in range(20)
    }
    subclass_by_id = {
        row.patent_id: row.main_subclass for row in rows if row.main_subclass
    }
    assert subclass_by_id == {"twin": "B01J"}


def test_themes_handle_empty_input_and_patent_without_text(spark):
    assert text_models.patent_themes(*sources(spark, []), TOPICS["chemistry"]).isEmpty()
    inputs = sources(spark, [("1", NEW, None)], [], [("1", 0, "C", "C07D")])
    assert_rows_equal(
        text_models.patent_themes(*inputs, TOPICS["chemistry"]), [("1", 0, "C07D")]
    )


def test_theme_purity_against_subclasses_on_sample_data(spark, larger_sample_dir):
    subclass_counts = defaultdict(Counter)
    for row in queries.chemistry_themes(spark, larger_sample_dir).dropna().collect():
        subclass_counts[row.theme][row.main_subclass] += 1
    dominant_count = sum(max(counts.values()) for counts in subclass_counts.values())
    assert (
        dominant_count / sum(counts.total() for counts in subclass_counts.values())
        >= 0.45
    )


def test_stored_themes_are_independent_of_partitioning(
    spark, larger_sample_dir, tmp_path
):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        map_themes(spark, larger_sample_dir, str(tmp_path))
    stored_themes = spark.read.parquet(str(tmp_path / "themes.parquet"))
    assert_rows_equal(
        queries.chemistry_themes(spark, larger_sample_dir), stored_themes.collect()
    )


def test_keywords_are_common_in_their_theme_and_rare_elsewhere(spark):
    patents = [
        ("1", NEW, "the Acid acid"),
        ("1", NEW, "the acid"),
        ("2", NEW, "the acid"),
    ]
    patents += [
        ("3", NEW, "the diode"),
        ("4", NEW, None),
        ("other topic", NEW, "diode"),
    ]
    texts = sources(spark, patents, [("2", "ester")])[:2]
    themes_df = create_df(
        spark, "patent_id string, theme int", [("1", 0), ("2", 0), ("3", 1), ("4", 2)]
    )
    assert_rows_equal(
        text_models.theme_keywords(*texts, themes_df, n=2),
        [
            (0, 1, "acid", 2, log(2)),
            (0, 2, "ester", 1, log(2) / 2),
            (1, 1, "diode", 1, log(4)),
            (1, 2, "the", 1, log(4 / 3)),
        ],
    )


def test_top_theme_keywords_are_not_stop_words_on_sample_data(spark, larger_sample_dir):
    top_keywords_df = queries.chemistry_theme_keywords(spark, larger_sample_dir).filter(
        "position = 1"
    )
    top_keywords = [row.word for row in top_keywords_df.collect()]
    assert len(top_keywords) == 20 and not {"a", "is", "the", "to"} & set(top_keywords)
