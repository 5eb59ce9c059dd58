import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    random_text,
    read_table_rows,
    unchanged,
)
from tillsight.llm import decontamination, jobs
from tillsight.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    WINDOW_WORDS,
    find_overlaps,
    flag_contaminated,
    without_contaminated,
    min_matching_words,
)

ITEMS = "item_id long, text string"


def has_overlap(text, item):
    """Check for overlap by brute force, trying every alignment of the benchmark item with the text."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    matches_by_offset = defaultdict(list)
    item_vocab = set(item_words)
    for doc_pos, word in enumerate(doc_words):
        for item_pos in (
            pos
            for pos in range(len(item_words) * (word in item_vocab))
            if item_words[pos] == word
        ):
            matches_by_offset[doc_pos - item_pos].append(doc_pos)
    windows = (
        (positions, start)
        for positions in matches_by_offset.values()
        for start in positions
    )
    min_matches = min_matching_words(len(item_words))
    return any(
        sum(start <= pos < start + WINDOW_WORDS for pos in positions) >= min_matches
        for positions, start in windows
    )


def make_contaminated_corpus():
    rng = random.Random(2)
    items = [random_words(rng, length) for length in (5, 8, 10, 14, 20, 45)]
    texts = [*EDGE_CASE_TEXTS, f"{random_text(rng, 50_000)} {' '.join(items[-1])}"]
    for item in items * 25:
        mutation_rate = rng.choice([0, 0.1, 0.25, 0.4])
        mutated_words = [
            "other" if rng.random() < mutation_rate else word
            for word in item[rng.randrange(2) :]
        ]
        prefix = random_text(rng, rng.randrange(3) * 9)
        suffix = random_text(rng, rng.randrange(2))
        texts.append(f"{prefix} {', '.join(mutated_words).capitalize()}. {suffix}")
    return list(enumerate(texts)), [
        *enumerate(map(" ".join, items)),
        (None, None),
        (9, ""),
        (10, " ".join(items[4])),
    ]


def test_seed_masks_cover_every_overlap():
    masks = [
        int(mask[::-1], 2) << shift
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS)
    ]
    for length in range(MIN_ITEM_WORDS, WINDOW_WORDS + 1):
        for positions in combinations(range(length), min_matching_words(length)):
            match_bits = sum(1 << pos for pos in positions)
            assert any(match_bits & mask == mask for mask in masks), positions


def test_contamination_flags_match_brute_force(spark):
    rows, items = make_contaminated_corpus()
    rows += [rows[20], (None, items[5][1]), (None, "clean"), (0, items[5][1])]
    docs = create_df(spark, rows, clashing=(*COLLIDING_COLUMNS, "item_id"))
    result = flag_contaminated(docs, create_df(spark, items, ITEMS)).collect()
    expected = [
        (*row, any(has_overlap(row[1], item) for _, item in items)) for row in rows
    ]
    assert Counter((*row[:2], row.contaminated) for row in result) == Counter(expected)
    assert 40 < sum(row.contaminated for row in result) < 120 and all(
        map(unchanged, result)
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", 64)
    rows, items = make_contaminated_corpus()
    docs = create_df(spark, rows[9:], clashing=COLLIDING_COLUMNS)
    clean_df = without_contaminated(docs, create_df(spark, items, ITEMS))
    expected_ids = [
        doc_id
        for doc_id, text in rows[9:]
        if not any(has_overlap(text, item) for _, item in items)
    ]
    assert (
        clean_df.dtypes == docs.dtypes
        and sorted(row.doc_id for row in clean_df.collect()) == expected_ids
    )


def test_overlap_reports_matched_span(spark):
    item = random_words(random.Random(0), 20)
    text = " ".join(["one", "two", *item[:6], "swapped", *item[7:], "end"])
    (overlap,) = find_overlaps(
        create_df(spark, [(1, text)]), create_df(spark, [(4, " ".join(item))], ITEMS)
    ).collect()
    assert overlap[2:] == (4, 2, 22, 19)


def test_empty_tables(spark):
    assert (
        without_contaminated(
            create_df(spark, [(1, "a b " * 9)]), create_df(spark, [], ITEMS)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            create_df(spark, []), create_df(spark, [(1, "a b " * 9)], ITEMS)
        ).count()
        == 0
    )


def test_contamination_report_matches_brute_force(spark, small_dir):
    items = read_table_rows(small_dir, "benchmark", "text")
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(has_overlap(text, item) for (item,) in items)
        for doc_id, text in docs
    }
    assert {
        row.doc_id: row.contaminated
        for row in jobs.contamination_report(spark, small_dir).collect()
    } == expected
