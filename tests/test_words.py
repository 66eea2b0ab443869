"""Word counting against a brute-force count in Python, and the approximate counts' bounds."""

import re
from collections import Counter

import pytest
from marquee.plans.discovery import MIN_COUNT, string_counts

# Made-up comment texts with odd separators, blanks, NULL, empty and repeated rows.
TEXTS = [
    "好看 好看 真的好看",
    "好看　剧情 一般",
    "  leading and trailing  ",
    "Tab\tSeparated\nLines\r\nhere",
    "no break space",
    "",
    None,
    "   ",
    "Café Café café",
    "😀 😀 ！ ！ ！",
    "好看 好看 真的好看",
]


def _python_counts(texts):
    return Counter(w for t in texts if t is not None for w in t.split())


# Characters near the edge of "white space": all 29 blanks Python's split() knows, plus
# look-alikes it does not split on (zero-width space, Mongolian vowel separator, word joiner).
_BLANKS = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_NEAR = "\u200b\u180e\u2060\ufeff"


def test_rare_chinese_strings_are_left_out_before_they_are_stored(spark):
    # Made-up comments: blanks inside words, other characters between them, a copy, an emoji and rare strings.
    texts = ["电 影好看", "电影，好看!", "ok电影　好看😀好", "龥一电影好看", None, "", "片名电影好\n看", "电影a好看"] * 2
    rows = [*enumerate(texts), (0, texts[0])]
    want = Counter()
    for text in texts:
        for piece in re.findall("[\u4e00-\u9fff]+", re.sub(r"\s", "", text or "")):
            want.update(piece[i : i + k] for i in range(len(piece)) for k in range(1, 5) if i + k <= len(piece))
    counts = string_counts(spark.createDataFrame(rows, "comment_id long, text string").repartition(3)).collect()
    got = {r["string"].to_bytes(8, "big", signed=True).decode("utf-16-be").strip("\0"): r["n"] for r in counts}
    assert got == {s: n for s, n in want.items() if n >= MIN_COUNT or len(s) == 1}
    assert len(got) < len(want)
