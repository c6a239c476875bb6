"""Fill-in-the-middle texts against a plain version."""

import re
from hashlib import sha256

from contrail.llm.infilling import restored, with_middle_last


def plainly(doc_id, text, share, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= share:
        return text, "plain", len(lines), None, None
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    spm = four % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return output, "spm" if spm else "psm", len(lines), len(prefix), len(middle)


def test_results_equal_the_plain_version(spark, odd_documents, no_documents):
    texts = ["a\nb\nc", "\n", "\n\nx\n", "one\n<S>\ntwo", "<\nS>\n", "<P", "ß😀\r\n漢\n", "long line " * 300_000 + "\nend"] + [
        "\n".join(f"line {i}" for i in range(n)) for n in range(40)
    ]
    more = spark.createDataFrame([(100 + i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    docs = odd_documents.select("doc_id", "text", "lang").unionByName(more.select("doc_id", "text", "form"), True)
    for share, suffix_first in ((100, 50), (60, 20)):
        rows = with_middle_last(docs, share=share, suffix_first=suffix_first).withColumn("again", restored()).collect()
        assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
        for r in rows:
            got = (r["fim_text"], r["form"], r["n_lines"], r["prefix_chars"], r["middle_chars"])
            assert got == plainly(r["doc_id"], r["text"], share, suffix_first)
            assert r["again"] == (r["text"] or "")
    assert with_middle_last(no_documents).count() == 0
