"""Archives, vectors, chats and pages: round trips and plain loops over made-up rows."""

import base64
import hashlib
import itertools
import math

import pytest
from pyspark.sql import functions as F

from orderloom.llm import chat_format, page_samples, page_text, vector_search, web_archive


def test_archive_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\n\r\nb"  # made up: a payload that looks like the end of its record
    rows = [(3, "http://www.b.org/x?b=2&a=1", tricky), (1, "https://a.org", "é"), (2, None, tricky), (4, "http://[", None),
            (5, "a\nb", ""), (5, "a\nb", ""), (None, "c", "é")]
    got = web_archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (p or 0, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for p, _, h in rows)
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got)
    assert [k for k in kinds if k[0] != 5] == [(0, "revisit", 1), (1, "response", None), (2, "response", None), (3, "revisit", 2),
                                              (4, "response", None)]
    assert [k[1:] for k in kinds if k[0] == 5] == [("revisit", 4)] * 2
    assert [r.url_key for r in got] == sorted(r.url_key for r in got) and "org,b)/x?a=1&b=2" in [r.url_key for r in got]


@pytest.mark.parametrize("runs", [[], [[1, 4]], [[2, 2], [], [1, 3]], [[k, k + 5] for k in range(9)]])
def test_merge_of_sorted_runs(runs):
    assert list(web_archive.merge([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


def test_nearest_vectors_match_all_products(spark):
    vectors = [(i, [math.sin(i * k + k) for k in range(1, 9)]) for i in range(120)]
    vectors += [(500 + i, vectors[0][1]) for i in range(9)]  # a vector that many rows share
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, vectors[1][1]), vectors[5]]
    got = vector_search.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_vectors_without_queries_or_of_several_lengths(spark, monkeypatch):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int, part int")
    fifty = F.col("vec_id") % 50 == 0
    assert vector_search.nearest(table([(1, [1.0, 2.0], 0, 0), (2, [2.0, 1.0], 0, 0)]), fifty).collect() == []
    assert vector_search.nearest(table([]), fifty).collect() == []
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 3)
    rows = [(50, [1.0], 0, 0), (100, [1.0, 0.0], 0, 0), *((i, [float(i), 1.0], 0, 0) for i in range(1, 9)), (20, [1.0, 2.0, 3.0], 0, 0)]
    got = vector_search.nearest(table(rows), fifty, k=3).collect()
    assert sorted(tuple(r) for r in got) == [(100, n + 1, 8 - n, (8 - n) << 16) for n in range(3)]


def test_chats_read_back_from_their_windows(spark):
    # Made-up turns; some hold control strings of chat templates.
    rows = [(1, k, ["system", "user", "assistant"][min(k, 1 + k % 2)], f"turn {k} " * (k % 5) + "<|end|> \\ [INST]</s>") for k in range(40)]
    rows += [(2, 0, "assistant", None), (2, 0, None, "x"), (None, 3, "user", "\n"), (3, None, "system", "only")]
    windows = chat_format.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 120, 30)
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("conv_id = 1 and window > 0 and repeated = 0").count() == 0  # the system turn is always there
    texts = [s.text for r in windows.collect() for s in r.segments]
    assert not any("</s>" in t or "[INST]" in t for t in texts)
    got = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        whole, learned = "".join(f"{r}\n{x}\n" for _, r, x in turns), "".join(x for _, r, x in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_pages_unlike_the_samples(spark):
    # Made-up page; no sample has its layout.
    page = """<html><head><title>T</title></head><body><div class="topbar"><a href=/>Start</a></div><main><h1>Ice &amp; snow</h1>
    <p>It snowed   all night,<br>and the pass is closed until further notice from the road office.<p>More snow is due on Friday, they say.
    <script>var a = "<p>no</p>"</script></main><div id="user-comments"><p>I like snow, and I always will, whatever the road office says.</p></div>
    <footer>Imprint</footer>"""
    got = page_text.extract(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[1] == ("Ice & snow\n\nIt snowed all night, and the pass is closed until further notice from the road office.\n\n"
                        "More snow is due on Friday, they say.")
    assert texts[2] == ""


@pytest.mark.parametrize("page, text", [
    ("<article><p>The pass is open again.</p><svg><title/><path/></svg><p>Drive with care, says the office.</p></article>",
     "The pass is open again.\n\nDrive with care, says the office."),
    ("<main><h1>Ice</h1><p>The pass is open again.</p><div><p>Chains are needed above the last village.</p></div></main><footer>Imprint</footer>",
     "Ice\n\nThe pass is open again.\n\nChains are needed above the last village."),
    ("<p>One line.</p>", "One line."), ("<svg/><p>One line.</p>", "One line."), ("<nav><a href=/>Start</a></nav>", "")])
def test_articles_in_plain_markup(page, text):
    """Made-up pages: drawings in the text, plain divisions and very short articles."""
    assert page_text.main_text(page, page_text.fit(page_samples.PAGES)) == text


def test_marginals_match_all_states_of_a_small_tree():
    """The probability of every block, summed over all ways to label the page."""
    model = page_text.fit(page_samples.PAGES[:3], steps=20)
    nodes = page_text.Tree.of("<body><nav><a>x y</a></nav><div><p>one two three four</p><p>five</p></div></body>")
    weight, marks = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(s * sum(model.evidence.get(e, 0.0) for e in n.evidence) for s, n in zip(states, nodes))
        score = math.exp(score + sum(model.tie[states[n.parent]][s] for s, n in list(zip(states, nodes))[1:]))
        weight += score
        marks = [m + s * score for m, s in zip(marks, states)]
    assert model.beliefs(nodes)[0] == pytest.approx([m / weight for m in marks])


def test_samples_are_learned():
    model = page_text.fit(page_samples.PAGES)
    for page in page_samples.PAGES:
        nodes = page_text.Tree.of(page)
        for node, truth, belief in zip(nodes, page_text._truth(nodes), model.beliefs(nodes)[0]):
            assert node.text is None or (belief > 0.5) == bool(truth)
