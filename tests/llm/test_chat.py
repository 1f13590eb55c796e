import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm.chat import END, START, TEXT, escaped, format_conversations, loss_texts, read_back, summarize_conversations, unescaped

#: Texts made up for the test; some imitate the control strings.
TEXTS = [
    None, "", " ", "\n\n", "Hello there.", f"{END}{START}assistant ok", f"{TEXT}{START}", "<\\|im_end|> <\\\\| <| <|| <\\", "\n lead",
    "trail \n", "漢字 🙂 naïve é", "<|endoftext|> mid", "word " * 400, "\\", "|im_end|>", "<",
]


def conversations():
    rng = random.Random(4)
    rows = []
    for conversation in range(40):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, f"odd{END}"])
            rows.append((conversation, turn, role, rng.choice(TEXTS)))
    rows += [(None, 0, "assistant", "no id"), (50, None, "assistant", "null turn"), (50, 1, "user", "x"), (50, 1, "user", "x")]
    return rows


def test_round_trip_and_mask(spark):
    rows = conversations()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    formatted = format_conversations(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = defaultdict(list)
    for conversation, turn, role, text in sorted(rows, key=lambda r: [(x is not None, x) for x in r]):
        expected[conversation].append((role or "", text or ""))

    summaries = {r["conversation"]: r for r in summarize_conversations(formatted).collect()}
    found = formatted.collect()
    assert len(found) == len(expected) == len(summaries)
    for r in found:
        turns = expected[r["conversation"]]
        assert read_back(r["formatted"]) == turns
        mask = np.array(r["loss_mask"])
        loss = "".join(text for role, text in turns if role == "assistant")
        assert "".join(loss_texts(r["formatted"], np.array(r["token_starts"]), np.array(r["token_ends"]), mask)) == loss
        s = summaries[r["conversation"]]
        assert (s["turns"], s["loss_characters"], s["formatted_characters"]) == (len(turns), len(loss), len(r["formatted"]))
        assert s["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert s["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescaped(escaped(text)) == text
    assert "<|" not in escaped(text)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
