import random
import re
import textwrap

import pytest

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows
from tripflow.llm import jobs
from tripflow.llm.licenses import TEMPLATES, scan_licenses

CONFLICTING_COLUMNS = ("row", "words", "blocks", "tokens", "matches", "label")


def extract_bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def test_containment_join_matches_brute_force(spark):
    rng = random.Random(0)
    words = "a b c d e f g".split()
    templates = {
        f"t{i}": [" ".join(rng.choices(words, k=rng.randint(2, 12)))] for i in range(12)
    }
    blocks_by_doc = [
        [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(3)]
        for _ in range(60)
    ]
    rows = [
        (doc_id, "\n\n".join(blocks)) for doc_id, blocks in enumerate(blocks_by_doc)
    ]
    expected = [
        (doc_id, block_index, label, overlap / len(template_bigrams))
        for doc_id, blocks in enumerate(blocks_by_doc)
        for block_index, block in enumerate(blocks)
        for label, (template,) in templates.items()
        if 10
        * (
            overlap := len(
                (template_bigrams := extract_bigrams(template)) & extract_bigrams(block)
            )
        )
        >= 6 * len(template_bigrams)
    ]
    scanned_df = scan_licenses(
        documents(spark, rows, CONFLICTING_COLUMNS), templates, containment=0.6
    )
    assert 100 < len(expected) < 1_000
    assert_same_rows(scanned_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_license_findings_report(spark, tmp_path):
    bsd_header = textwrap.indent(
        textwrap.fill(TEMPLATES["bsd"][0].replace("permitted", "allowed"), 40), " * "
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "The MIT\nLicense; not the mit-licensed, émit license or mit license"),
        (4, "GNU Lesser General Public License, Apache_License"),
        (5, f"{bsd_header}:\n\nint main() {{}}"),
        (6, "All.\nRights reserved. Reserved rights, all."),
        (7, f"{random_text(7, 50_000)}.\nALL RIGHTS RESERVED"),
        (None, "MİT license"),
        (8, "mit license"),
        (8, "mit license"),
    ]
    documents(spark, rows, CONFLICTING_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 12, 2, 1, 10, "mit", "mit", 1.0),
        (4, 7, 2, 2, 5, "apache,gpl", "apache,gpl,lgpl", 1.0),
        (5, 23, 0, None, None, "", "bsd", 18 / 20),
        (6, 6, 0, None, None, "", "", 0.0),
        (7, 50_003, 0, None, None, "", "proprietary", 1.0),
        (None, 2, 0, None, None, "", "", 0.0),
        *[(8, 2, 1, 0, 0, "mit", "mit", 1.0)] * 2,
    ]
    assert_same_rows(jobs.license_findings(spark, str(tmp_path)), expected)


def test_multi_paragraph_template_matches_full_text_but_not_heading(spark):
    license_text = "\n\n".join(
        ["Made Up Licence", *(f"{random_text(seed, 30)}." for seed in range(3))]
    )
    scanned_df = scan_licenses(
        documents(spark, [(1, license_text), (2, "A made up licence")]),
        {"own": [license_text]},
    )
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "inline(matches)"),
        [(1, block_index, "own", 1.0) for block_index in (1, 2, 3)],
    )


def test_creative_commons_licenses_get_distinct_labels(spark):
    names = ["CC BY", "CC BY-SA", "CC BY-ND", "CC BY-NC", "CC BY-NC-ND", "CC BY-NC-SA"]
    scanned_df = scan_licenses(
        documents(spark, enumerate(f"License: {name} 4.0" for name in names))
    )
    assert_same_rows(
        scanned_df.select("doc_id", "matches.label"),
        enumerate([name.lower().replace(" ", "-")] for name in names),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), {"free": ["Free"]})
