"""Tests for sentence-span deduplication against a single-pass, in-memory reference."""

import random
from itertools import pairwise

from marketframe.llm import queries
from marketframe.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    sentence_bounds,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_prose,
)
from tests.support import collect_sorted_rows

THREE_SENTENCE_RULE = SpanRule(sentences=3, min_words=0)


def split_sentences(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(sentence_bounds(data))]


def reference_dedup(texts, rule):
    seen, results = set(), []
    for text in texts:
        sentences, removed_indices = split_sentences(text or ""), set()
        sentence_words = [tuple(sentence.split()) for sentence in sentences]
        for first in range(len(sentences)):
            words = ()
            # Every sentence has at least one word, so longer spans are unions of those checked here.
            for last in range(first, min(first + rule.ample_words, len(sentences))):
                words += sentence_words[last]
                meets_minimums = (
                    last - first + 1 >= rule.sentences and len(words) >= rule.min_words
                )
                if meets_minimums or len(words) >= rule.ample_words:
                    removed_indices.update(
                        range(first, last + 1) if hash(words) in seen else ()
                    )
                    seen.add(hash(words))
        prefix = (text or "").encode().removesuffix(b"".join(sentences))
        kept_bytes = b"".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results.append(text and (prefix + kept_bytes).decode())
    return results


def get_deduplicated_texts(rows, rule=SpanRule()):
    result = remove_repeated_sentences(make_documents_df(rows), rule)
    return [text for _, text in collect_sorted_rows(result, "doc_id", "text")]


def test_detects_sentence_boundaries():
    sentences = split_sentences('  One 1.5 m. "Two?!" three\n\n four。五')
    expected = ["One 1.5 m. ", '"Two?!" ', "three\n\n ", "four。", "五"]
    assert [sentence.decode() for sentence in sentences] == expected


def test_spans_use_sliding_window_and_normalize_whitespace():
    texts = [
        "A. B. C. D.",
        "É. B.\n C.  D. Y.",
        "A. B. X. C. D.",
        "P. Q. R. P. Q. R. P.",
    ]
    result = remove_repeated_sentences(
        make_documents_df(make_document_rows(texts)), THREE_SENTENCE_RULE
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "removed", "n_sentences", "n_removed_sentences"
    ) == [
        (0, texts[0], [], 4, 0),
        (1, "É. Y.", [(3, 14)], 5, 3),
        (2, texts[2], [], 5, 0),
        (3, "P. Q. R. ", [(9, 20)], 7, 4),
    ]


def test_keeps_short_duplicate_spans_and_removes_long_duplicate_sentence():
    long_sentence = " ".join(f"w{n}" for n in range(30))
    texts = [
        f"Yes. No. Well. {n} {make_prose(n, 30)} {long_sentence}. End {n}."
        for n in (1, 2)
    ]
    assert get_deduplicated_texts(make_document_rows(texts)) == [
        texts[0],
        texts[1].replace(f"{long_sentence}. ", ""),
    ]


def test_removes_duplicate_passage_including_short_last_sentence():
    passage = " ".join(f"w{n}" for n in range(35)) + ". That is all. "
    texts = [f"{passage}First.", f"Second. {passage}Third.", passage]
    assert get_deduplicated_texts(make_document_rows(texts)) == [
        texts[0],
        "Second. Third.",
        "",
    ]


def test_detects_51_word_duplicate_without_sentence_boundaries():
    def make_words(prefix, count):
        return [f"{prefix}x{n}" for n in range(count)]

    texts = [
        " ".join(
            make_words(f"a{n}", n % 17)
            + make_words(f"shared{n % 40}", 51)
            + make_words(f"z{n}", n % 13)
        )
        for n in range(120)
    ]
    deduped_texts = get_deduplicated_texts(make_document_rows(texts))
    assert deduped_texts[:40] == texts[:40]
    for text, deduped_text in zip(texts[40:], deduped_texts[40:]):
        removed_words = set(text.split()) - set(deduped_text.split())
        assert len(removed_words) >= 32 and all(
            word.startswith("shared") for word in removed_words
        )


def test_matches_reference_on_edge_cases_and_dense_duplicates():
    rng = random.Random(2)
    pool = [make_prose(n, 5 + n) + " " for n in range(5)]
    texts = ["".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for rule in (SpanRule(), THREE_SENTENCE_RULE):
        assert get_deduplicated_texts(
            make_document_rows(texts), rule
        ) == reference_dedup(texts, rule)


def test_handles_null_and_duplicate_ids():
    rows = [(None, "A. B. C."), (4, "A. B. C."), (4, "A. B. C.")]
    rows += [(9, "D. E. F. 1"), (9, "D. E. F. 2")]
    first_text, duplicate_text, *same_id_texts, null_id_text = get_deduplicated_texts(
        rows, THREE_SENTENCE_RULE
    )
    assert (first_text, duplicate_text, null_id_text) == ("A. B. C.", "A. B. C.", "")
    assert same_id_texts in (["1", "D. E. F. 2"], ["2", "D. E. F. 1"])


def test_empty_input_returns_no_rows():
    assert get_deduplicated_texts([]) == []


def test_query_matches_reference(spark, data_dir, sample):
    deduped_texts = reference_dedup(sample.values(), SpanRule())
    expected = [
        (doc_id, text, len(sample[doc_id]) - len(text))
        for doc_id, text in zip(sample, deduped_texts)
    ]
    result = queries.sentence_dedup(spark, data_dir)
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed_chars") == expected
