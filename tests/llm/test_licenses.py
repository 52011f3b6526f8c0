import pytest

from tests.llm.support import edge_case_rows, corpus_database, create_documents_df
from tests.support.compare import assert_matches_sql, assert_same_rows
from tracklake.llm.jobs import license_report
from tracklake.llm.license_templates import NOTICES, Template
from tracklake.llm.licenses import scan_licenses, tokenize_template
from tracklake.statements import build_statement

MIT_WORDS = tokenize_template(
    next(notice.text for notice in NOTICES if notice.label == "mit")
)


def collect_license_spans(spark, *texts: str, **options) -> list[list[tuple]]:
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.label, span.first_word, span.last_word, span.score)
            for span in row.spans
        ]
        for row in rows
    ]


def test_core_phrase_matches_agree_with_reference_sql(spark, sample_source):
    report = license_report(spark, sample_source).toArrow()
    assert_matches_sql(
        report, corpus_database(sample_source), build_statement("license_phrases")
    )
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])


def test_phrases_match_whole_words_ignoring_case_and_punctuation(spark):
    texts = [
        "x CC-BY-NC cc by nc",
        "under the\nMIT_license.",
        "under the new MIT license",
        "acc by nc",
        "cc by ncé",
    ]
    assert collect_license_spans(spark, *texts) == [
        [("cc-by-nc", 1, 3, 1), ("cc-by-nc", 4, 6, 1)],
        [("mit", 0, 3, 1)],
        [],
        [],
        [],
    ]


def test_notice_matching_tolerates_word_insertions_deletions_and_substitutions(spark):
    edited = [
        *MIT_WORDS[:10],
        "quite",
        "freely",
        "indeed",
        *MIT_WORDS[10:20],
        *MIT_WORDS[22:35],
        "other",
        *MIT_WORDS[36:],
    ]
    swapped_halves = MIT_WORDS[24:] + MIT_WORDS[:24]
    separated_halves = [*MIT_WORDS[:24], *["filler"] * 50, *MIT_WORDS[24:]]
    actual = collect_license_spans(
        spark,
        *map(
            " ".join,
            (["intro", *edited], MIT_WORDS * 2, swapped_halves, separated_halves),
        ),
    )
    assert actual[0] == [
        ("mit", 1, len(edited), pytest.approx((len(MIT_WORDS) - 3) / len(edited)))
    ]
    assert actual[1] == [
        ("mit", 0, len(MIT_WORDS) - 1, 1),
        ("mit", len(MIT_WORDS), 2 * len(MIT_WORDS) - 1, 1),
    ]
    assert actual[2:] == [[], []]


def test_detects_license_and_version_of_gnu_headers(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} "
        "Public License as published by the Free Software Foundation; either version {1} of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU {0} Public License for more details."
    )
    lgpl_header = header.format("Lesser General", 3).replace("program", "library")
    actual = collect_license_spans(
        spark, header.format("General", 2), header.format("General", 3), lgpl_header
    )
    assert [{label for label, *_ in spans} for spans in actual] == [
        {"gpl", "gpl-2"},
        {"gpl", "gpl-3"},
        {"lgpl"},
    ]


def test_standalone_later_paragraphs_match_only_their_own_license(spark):
    disclaimer = (
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
        "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
        "THE SOFTWARE."
    )
    condition = (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    )
    endorsement = (
        "Neither the name of the University nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    actual = collect_license_spans(
        spark,
        condition,
        disclaimer.format("OR COPYRIGHT HOLDERS"),
        disclaimer.format(""),
        endorsement,
    )
    assert [[label for label, *_ in spans] for spans in actual] == [
        ["mit"],
        ["mit"],
        ["unlicense"],
        ["bsd"],
    ]


def test_similar_clause_from_another_license_does_not_match(spark):
    artistic_clause = (
        "The name of the Copyright Holder may not be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    )
    assert collect_license_spans(spark, artistic_clause) == [[]]


def test_reports_overlapping_matches_and_ignores_only_ascii_case(spark):
    templates = [Template("loop", "a b a b a"), Template("accent", "école de droit")]
    actual = collect_license_spans(
        spark, "a b a b a b a", "École de droit", "école DE droit", templates=templates
    )
    assert actual == [[("loop", 0, 4, 1), ("loop", 2, 6, 1)], [], [("accent", 0, 2, 1)]]


def test_returns_one_result_per_edge_case_row(spark, awkward):
    notice_row = (9, "under the MIT license " * 3000)
    docs = awkward.unionByName(
        create_documents_df(spark, [notice_row, notice_row]), allowMissingColumns=True
    )
    expected = [
        (doc_id, len(tokenize_template(text or "")), 0)
        for doc_id, text, *_ in edge_case_rows()
    ]
    actual = (
        scan_licenses(docs).selectExpr("doc_id", "n_words", "size(spans)").collect()
    )
    assert_same_rows(actual, expected + [(9, 12_000, 3000)] * 2)


def test_empty_input_returns_no_rows_and_short_templates_are_rejected(no_documents):
    assert scan_licenses(no_documents).count() == 0
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(no_documents, [Template("mit", "MIT License")])
