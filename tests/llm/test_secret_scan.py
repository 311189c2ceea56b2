from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from shelfmatch.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import create_df, sort_rows, write_tables

# All credentials in these tests are fake.
HEX = "9f3a1c7be04d58a26b91fe3c07d4"
BASE64 = "q7Zp2LmX9vRt4KcW8yHs3NdB6"
ACCESS = "AKIA" + "Q7" * 8
SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def entropy(run: str, window: int) -> float:
    window_counts = (
        Counter(run[start : start + window]).values()
        for start in range(len(run) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    )


def brute_force(text: str, whole_matches: bool = False) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in SECRET_RULES
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            window = min(len(run[0]), char_class.window)
            if window >= 16 and round(
                entropy(run[0], window), 6
            ) >= char_class.min_bits * math.log(window, char_class.window):
                if not any(re.search(pattern, run[0]) for pattern in ALLOW_LIST):
                    spans.append((char_class.kind, *run.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(n: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "toKen",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += [
        "hunter22",
        "AKIA",
        HEX,
        HEX[:23],
        HEX.upper(),
        BASE64,
        ACCESS,
        ACCESS[:19],
        "a" * 30,
        "token=",
        "secret:",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n)]


@pytest.mark.parametrize(
    "own", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, own):
    rng = random.Random(3)
    runs = [
        "".join(rng.choices(own.alphabet[: 1 + n], k=own.window + n)) for n in range(70)
    ]
    actual = (
        create_df(spark, list(enumerate(runs)))
        .select(max_window_entropy(col("text"), own))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [entropy(run, own.window) for run in runs], abs=1e-6
    )


def test_detects_padded_secrets_and_applies_allow_list_only_to_entropy_matches(spark):
    uuid = "3f2b8c1e-9a47-4d60-B5E3-7C81D0F6A924"
    identifier = "QuickBrownFoxJumpsOverLazyDogs"
    texts = [
        "x" * 200 + BASE64 + "x" * 200,
        identifier,
        uuid,
        "arm64/crypto/aes256-decrypt",
        f"{BASE64}EXAMPLE",
        f"token={BASE64}EXAMPLE",
    ]

    def detect_kinds(**options):
        rows = scan_secrets(
            create_df(spark, list(enumerate(texts))), **options
        ).collect()
        return [[span.kind for span in row.secrets] for row in rows]

    assert detect_kinds() == [["entropy_base64"], [], [], [], [], ["assign"]]
    assert all("entropy_base64" in kinds for kinds in detect_kinds(allow_list=()))


def test_redacts_keys_shorter_than_window(spark):
    # Fake keys: 128 bits in base64, a base32 seed and 64 bits in hex.
    keys = ["q7Zp2LmX9vRt4KcW8yHs3A==", "K5QW2ZR7XM3TJB6N", "9f3a1c7be04d58a2"]
    non_secrets = [
        "internationalization",
        "4929173650281746",
        "a1a1a1a1a1a1a1a1a1",
        "lib/arm64/crypto-v2",
    ]
    docs_df = create_df(
        spark, [(n, f"é {text} ok") for n, text in enumerate(keys + non_secrets)]
    )
    actual = [row.text for row in redact_secrets(scan_secrets(docs_df), "#").collect()]
    assert actual == [f"é {text} ok" for text in ["#==", "#", "#", *non_secrets]]


@pytest.mark.parametrize(
    "own", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_most_random_keys_at_each_short_length(spark, own):
    rng = random.Random(4)
    # Randomly generated fake keys.
    keys = [
        (n, "".join(rng.choices(own.alphabet, k=n)))
        for n in range(16, 24)
        for _ in range(100)
    ]
    rows = scan_secrets(
        create_df(spark, keys), patterns=(), classes=[own], allow_list=()
    ).collect()
    detections_by_length = Counter(len(row.text) for row in rows if row.secrets)
    assert min(detections_by_length[n] for n in range(16, 24)) >= 90


def test_redaction_replaces_only_detected_spans(spark):
    texts = [None, "", HEX, f"😀 {HEX} " * 3000, *generate_fuzz_texts(300)]

    def reference_redact(text):
        secret_offsets = {
            i for _, start, end in brute_force(text) for i in range(start, end)
        }
        return re.sub(
            "\0+",
            "#",
            "".join(
                "\0" if i in secret_offsets else character
                for i, character in enumerate(text)
            ),
        )

    docs_df = create_df(spark, list(enumerate(texts))).selectExpr(
        "*", "'mine' AS secrets", "'mine' AS x"
    )
    actual = (
        redact_secrets(scan_secrets(docs_df), "#")
        .select("doc_id", "text", "x")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (n, text and reference_redact(text), "mine") for n, text in enumerate(texts)
    )


def test_entropy_scan_stops_early_only_after_reaching_threshold(spark):
    # A fake key with increasing entropy: 8, then 24 distinct characters.
    runs_df = create_df(
        spark,
        [("a1" * 500 + "a1b2c3d4" * 4 + "Zq7Xw9Kp2Lm4Nv6Bc8Ty3Ur5",)],
        "run string",
    )
    char_class = CHARACTER_CLASSES[-1]
    early_stop_entropy, full_scan_entropy = runs_df.select(
        max_window_entropy(runs_df.run, char_class, enough=2.5),
        max_window_entropy(runs_df.run, char_class),
    ).first()
    assert 2.5 < early_stop_entropy < 3 < 4.5 < full_scan_entropy
