"""Test piecewise hashing against a byte-by-byte reference implementation. All texts are synthetic."""

import string
from random import Random

from tests.llm.corpus import CONFLICTING_COLUMNS, make_document, generate_text, table
from wakeline.llm.fingerprints import fingerprint_similarity, with_fingerprints

UINT64_MASK = (1 << 64) - 1
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def mix_hash(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def reference_fingerprint(text: str) -> str:
    window, hashes = 0, []
    for byte in text.encode():
        window = window >> 8 | byte << 48
        hashes.append(mix_hash(UINT64_MASK - window))

    def compute_signature(level: int) -> str:
        chars, chunk_hash = [], 0
        for position, value in enumerate(hashes, 1):
            chunk_hash += value
            if value < (1 << 64) // (3 << level) or position == len(hashes):
                chars.append(
                    BASE64_ALPHABET[mix_hash(chunk_hash + level & UINT64_MASK) >> 58]
                )
                chunk_hash = 0
        return "".join(chars)

    level = initial_level = next(
        level for level in range(48) if 64 * 3 << level >= len(hashes)
    )
    while level > max(initial_level - 2, 0) and len(compute_signature(level)) < 16:
        level -= 1
    while len(compute_signature(level)) > 128:
        level += 1
    return f"{3 << level}:{compute_signature(level)}:{compute_signature(level + 1)}"


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] if char_a == char_b else 1 + min(prev_row[j + 1], row[j])
            )
    return row[-1]


def compute_fingerprints(spark, texts: list[str | None]) -> list[str]:
    docs_df = table(
        spark,
        "documents",
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    )
    return [
        row.fingerprint
        for row in sorted(
            with_fingerprints(docs_df).select("doc_id", "fingerprint").collect()
        )
    ]


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float | None]:
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]


def test_fingerprints_match_rolling_hash_reference(spark):
    rng = Random(5)
    texts = [
        generate_text(rng, count, lang)
        for count in (1, 2, 9, 40, 300, 2_000)
        for lang in ("ka", "lo", "zh")
    ]
    texts += [
        None,
        "",
        "a",
        "\0" * 20,
        "ab" * 3_000,
        "The same line again.\n" * 400,
        generate_text(rng, 40_000),
        texts[9],
        "",
    ]
    actual = compute_fingerprints(spark, texts)
    assert actual == [reference_fingerprint(text or "") for text in texts]
    assert max(map(len, actual)) <= 270


def test_similarity_uses_edit_distance_at_shared_block_sizes(spark):
    rng = Random(6)
    signatures = [
        [
            "same" + "".join(rng.choices("ABCDEF", k=rng.randint(0, 90)))
            for _ in range(4)
        ]
        for _ in range(30)
    ]
    same_size = [(f"6:{a}:{b}", f"6:{c}:{d}") for a, b, c, d in signatures]
    adjacent_size = [(f"12:{c}:{d}", f"6:{a}:{b}") for a, b, c, d in signatures]
    edge_cases = {
        ("3::", "3::"): 1,
        ("3:abcd:ab", "12:abcd:ab"): 0,
        ("3:abcX:a", "3:abcY:a"): 0,
        (None, "3::"): None,
    }
    assert compute_similarities(spark, [*same_size, *adjacent_size, *edge_cases]) == [
        *(
            1
            - (reference_edit_distance(a, c) + reference_edit_distance(b, d))
            / len(a + b + c + d)
            for a, b, c, d in signatures
        ),
        *(1 - reference_edit_distance(b, c) / len(b + c) for _, b, c, _ in signatures),
        *edge_cases.values(),
    ]


def test_similarity_decreases_with_edit_size_regardless_of_position(spark):
    rng = Random(7)
    text = generate_text(rng, 3_000, "lo")
    other = generate_text(rng, 3_000, "lo")
    half = len(text) // 2
    variants = [
        "A new start. " + text,
        text + " A new end.",
        text[:half] + other[half:],
        other[:half] + text[half:],
    ]
    original, *edited = compute_fingerprints(spark, [text, *variants, other])
    at_start, at_end, second_half, first_half, unrelated = compute_similarities(
        spark, [(original, fingerprint) for fingerprint in edited]
    )
    assert (
        1 > min(at_start, at_end) > 0.9
        and 0.3 < second_half < 0.75
        and 0.3 < first_half < 0.75
        and unrelated == 0
    )


def test_preserves_all_rows_and_columns(spark):
    docs_df = table(
        spark,
        "documents",
        [make_document(None, None, None, None), *[make_document(1, "Twice.")] * 2],
        clashing=True,
    )
    result_df = with_fingerprints(docs_df.selectExpr("*", "7 AS fingerprint"))
    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    rows = result_df.collect()
    assert [row.fingerprint for row in rows] == [
        "3::",
        *[reference_fingerprint("Twice.")] * 2,
    ]
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    assert with_fingerprints(table(spark, "documents", [])).isEmpty()
