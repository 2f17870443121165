"""Operators on embeddings, conversations, pages and labelled documents, and the whole pipeline."""

import hashlib
import os
import re
import time
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

import corpus_pipeline
from pinledger.llm import byte_classifier, chat_format, dropout_pieces, main_text, vector_links


def _all_links(rows):
    """Number of links and smallest reachable id of each vector, from all pairs."""
    units, known = [], {}
    for r in rows:
        v = None if r.embedding is None or None in r.embedding else np.array(r.embedding, float)
        fine = v is not None and len(v) and np.isfinite(v).all() and v.any() and r.label is not None
        known[r.vec_id] = (0, r.vec_id)
        if fine:
            units.append((r.vec_id, (r.label, len(v)), v / np.linalg.norm(v)))
    near = {a: {b for b, kb, vb in units if a != b and ka == kb and va @ vb >= 0.98} for a, ka, va in units}
    for a in near:
        seen, todo = {a}, [a]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        known[a] = (len(near[a]), min(seen))
    return known


@pytest.mark.parametrize("source", ["sf0.01", "odd", "made", "none"])
def test_vector_links_equal_those_of_all_pairs(spark, data_root, source):
    if source in ("made", "none"):
        inf, nan = float("inf"), float("nan")
        rows = [([1.0, 0.0], 1), ([2.0, 0.0], 1), ([1.0, 0.0], 1), ([1.0, 0.0], 2), ([0.0, 0.0], 1), ([], 1), (None, 1),
                ([inf, 1.0], 1), ([nan, 1.0], 1), ([None, 1.0], 1), ([1.0, 0.0], None), ([1.0, 0.1], 1), ([1.0, 0.25], 1),
                ([1.0, 0.0, 0.0], 1), ([1e-30, 0.0], 1)] * (source == "made")
        vectors = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)],
                                        "vec_id long, embedding array<float>, label int, key string")
    else:
        vectors = spark.read.parquet(str(data_root / source / "embeddings.parquet"))
    want = _all_links(vectors.collect())
    got = vector_links.link_vectors(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert len(got) == len(want) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_links_in_a_large_group_just_below_the_limit(spark):
    """Most vectors of the group are too far apart to link, and each has more close neighbours than a window holds."""
    noise = np.random.default_rng(7)
    vectors = noise.normal(size=64) + noise.normal(size=(4_000, 64)) * (1 / 0.965 - 1) ** 0.5
    vectors = vectors.astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    root, before = np.arange(len(unit)), None
    while before is None or (root != before).any():
        before, root = root, np.array([root[row].min() for row in near])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    assert got == {i: (n - 1, c) for i, (n, c) in enumerate(zip(near.sum(axis=1).tolist(), root.tolist()))}


#: Invented turns that imitate the format's control strings; no real conversation.
TRICKY = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|>\n", "a <| b |> <\\\\| c", "", None, "\n\n", "ends in <", "plain",
          "<|im_end|><|im_start|>assistant ok", "a<|im_start|>", "<|im_end|>", "b <|im_end|> c"]


@pytest.mark.parametrize("source", ["sf0.01", "odd", "made", "none"])
def test_formatted_conversations_read_back_as_they_were(spark, data_root, source):
    if source in ("made", "none"):
        rows = [(k % 3, k // 3, role, text, 0) for k, (role, text) in enumerate(
            (role, text) for text in TRICKY for role in ("user", "assistant", None, "od\\d\n<|im_end|>\nrole"))]
        table = spark.createDataFrame(rows * (source == "made"),
                                      "conv_id long, turn long, role string, text string, at int")
    else:
        table = spark.read.parquet(str(data_root / source / "conversations.parquet"))
    formatted = chat_format.format_conversations(table)
    order = lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")
    texts = {r.conv_id: r for r in formatted.collect()}
    digests = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, turns in groupby(sorted(table.collect(), key=order), lambda r: r.conv_id):
        turns = [(r.role or "", r.text or "") for r in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        read = digests.pop(conv_id)
        assert (read.n_turns, read.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (read.loss_chars, read.loss_sha256) == (len(learned), sha(learned))
        assert read.formatted_chars == len(texts[conv_id].formatted)
        assert [texts[conv_id].formatted.count(mark) for mark in ("<|im_start|>", "<|im_end|>")] == [len(turns)] * 2
        if not any("<" in r + t or "\\" in r or "\n" in r for r, t in turns):
            assert texts[conv_id].formatted == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)
    assert not digests


def test_scores_tell_good_documents_from_bad_ones(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    scored = byte_classifier.score_documents(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert ((scored.score >= 0) & (scored.score <= 1)).all()
    rank = scored.score.rank()
    good, bad = rank[scored.quality == 1], rank[scored.quality == 0]
    assert (good.mean() - (len(good) + 1) / 2) / len(bad) > 0.97
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_scores_exist_for_odd_documents(spark, data_root):
    odd = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    none = spark.read.parquet(str(data_root / "odd" / "labels.parquet")).limit(0)
    rows = byte_classifier.score_documents(odd, none).collect()
    assert len(rows) == odd.count() and {r.score for r in rows} == {0.5}


def test_scores_equal_those_of_plain_loops():
    """Filters slide over the whole text; chunks are pairs of neighbouring blocks."""
    network, noise = byte_classifier.ByteNetwork(3), np.random.default_rng(0)
    network.weights["out"] = noise.normal(size=2 * byte_classifier.FILTERS).astype(np.float32)
    w, block, width = network.weights, byte_classifier.BLOCK, byte_classifier.WIDTH
    texts = ["", "short", "x" * 512, "".join(map(chr, noise.integers(32, 300, 1_500))), "y" * 513]
    for text, score in zip(texts, network.score(texts)):
        data = text.encode()
        blocks = max(1, -(-len(data) // block))
        data = data.ljust(blocks * block + width, b"\0")
        best = [np.max([w["table"][list(data[at:at + width])].ravel() @ w["filters"]
                        for at in range(k * block, (k + 1) * block, byte_classifier.STRIDE)], axis=0) for k in range(blocks)]
        active = np.tanh(np.array(best) + w["shift"])
        chunks = np.maximum(active[:-1], active[1:]) if blocks > 1 else active
        value = np.concatenate([chunks.mean(axis=0), chunks.max(axis=0)]) @ w["out"] + w["base"][0]
        assert score == pytest.approx(1 / (1 + np.exp(-value)), abs=1e-4)


def test_slopes_are_those_of_the_loss():
    texts = ["good text " * 90, "BAD!! " * 300, "", "x" * 513]
    labels, network = np.array([1, 0, 1, 0], np.float32), byte_classifier.ByteNetwork(3)
    network.weights["out"] = np.random.default_rng(0).normal(size=2 * byte_classifier.FILTERS).astype(np.float32)

    def loss():
        p = network.score(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    network.training = True
    slopes = network.gradients(*byte_classifier.byte_blocks(texts), labels)
    for name, at in (("out", 3), ("base", 0), ("shift", 2), ("filters", (5, 1)), ("table", (ord("o"), 2))):
        value = network.weights[name][at]
        ends = []
        for step in (0.01, -0.01):
            network.weights[name][at] = value + step
            ends.append(loss())
        network.weights[name][at] = value
        assert slopes[name][at] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=0.05, abs=2e-3)


ODD_TEXTS = [None, "", " ", "  two  spaces ", "▁ literal", "tab\tand\nline", "é中😀\x00", "x" * 5_000, "the the the the the the"]


def test_dropout_changes_pieces_but_not_the_text(spark, data_root):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, plain = SentencePieceProcessor(model_file=path), dropout_pieces.Pieces(path, 0, 0)
    made = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("doc_id", "text").union(made)
    texts = [r.text or "" for r in docs.collect()]
    for text in texts:
        if "▁" not in text:
            assert plain.encode(text).tolist() == model.encode(text)
    rows = dropout_pieces.encode_documents(docs).collect()
    assert len(rows) == len(texts) and all(r.lossless and r.n_ids == len(r.ids) for r in rows)
    assert sum(r.n_ids for r in rows) > 1.05 * sum(len(model.encode(t)) for t in texts)
    again = dropout_pieces.encode_documents(docs, seed=1).collect()
    assert sum(a.ids != b.ids for a, b in zip(rows, again)) > 0.9 * len(rows)


def _merged(model, word, skips):
    """The word's pieces after taking the best merge again and again, unless ``skips`` says to leave it out."""
    scores = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    parts, left_out = list(word), set()
    while True:
        places = np.cumsum([0, *map(len, parts)]).tolist()
        able = [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in scores and (places[k], a, b) not in left_out]
        if not able:
            return parts
        k = min(able)[1]
        if next(skips):
            left_out.add((places[k], parts[k], parts[k + 1]))
        else:
            parts[k:k + 2] = [parts[k] + parts[k + 1]]


def test_agendas_merge_like_one_merge_at_a_time(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pieces = SentencePieceProcessor(model_file=path), dropout_pieces.Pieces(path, 0.3, 5)
    words = ["internationalisation", "aaaaaaaaaaaaaaaa", "thewhere,the", "x", "", "  two", "ÀÉ漢字\U0001f600b", "of" * 30]
    text = " ".join(words * 5)
    places = []
    monkeypatch.setattr(pieces, "_merge_all", lambda parts, starts, lengths, at: places.extend(at.tolist()))
    pieces.encode(text)
    monkeypatch.undo()
    units = re.findall(" *[^ ]+| +", " " + text)
    assert len(units) == len(places)
    want = [p for unit, place in zip(units, places) for p in _merged(model, unit, pieces._skips(place))]
    known = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())}
    want = [x for p in want for x in ([p.encode()] if p in known else [bytes([b]) for b in p.encode()])]
    assert [pieces._texts[i] for i in pieces.encode(text)] == want
    monkeypatch.setattr(dropout_pieces, "WIDTHS", (1,))
    assert [pieces._texts[i] for i in pieces.encode(text)] == want


def test_each_occurrence_of_a_word_has_its_own_skips(monkeypatch):
    """A frequent word is segmented in as many ways, and as often in each, as with skips drawn anew each time."""
    pieces = dropout_pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.1, 0)
    word, ways = "international", Counter()
    for key in range(4):
        ids = pieces.encode(" ".join([word] * 5_000), key)
        texts = [pieces._texts[i].decode() for i in ids]
        starts = [k for k, t in enumerate(texts) if t.startswith(" ")] + [len(texts)]
        ways.update(tuple(texts[a:b]) for a, b in zip(starts, starts[1:]))
    noise = np.random.default_rng(0)
    merges = iter(lambda: noise.random() < 0.1, None)
    characters = pieces._of_character[[ord(c) for c in f" {word}"]].tolist()
    monkeypatch.setattr(pieces, "_skips", lambda place: merges)
    drawn = Counter(tuple(pieces._texts[pieces._ids[p]].decode() for p in pieces.merge_long(list(characters), 0) if p >= 0)
                    for _ in range(20_000))
    assert ways.total() == 20_000 and len(ways) > 50
    for way, times in drawn.most_common(8):
        assert abs(times - ways[way]) < 6 * (2 * times) ** 0.5


LONG = "This is a much longer paragraph of text that goes on and on for many more words than a menu has."
PAGES = {
    None: "", "": "", "just text": "", "<p>": "", "<nav><a href=x>Home</a></nav>": "",
    f"<head><title>T</title></head><body><header>Site</header><main><h1>Head</h1><p>{LONG}<br>a&nbsp;b &lt;p&gt;</main>":
        f"Head {LONG} a b <p>",
    f"<article><p>{LONG}</p><aside>More</aside><div class='ad'>{LONG}</div><p>In <b>bo</b>ld.</p></article><footer>F</footer>":
        f"{LONG} In bold.",
    f"<div id='content'><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><div class='reader comments'><p>{LONG}</p></div>":
        f"{LONG} Yes. {LONG}",
    f"<article><script>if (a<b) x='</p>'</script><p>{LONG}<form><input>Mail</form><!-- <p>no --></article": LONG,
}


def test_main_text_leaves_out_what_surrounds_the_article(spark, data_root):
    made = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate(PAGES)],
                                 "page_id long, url string, html string, page int")
    rows = main_text.extract_pages(made).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.page_id)] == list(PAGES.values())
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    found = {r.page_id: r for r in main_text.extract_pages(pages).collect()}
    for r in pages.collect():
        inside = re.sub(r"</?(p|h1|br)>", " ", re.search(r"<article>(.*?)(</article>|$)", r.html, re.DOTALL)[1])
        want = " ".join(main_text.unescape(re.sub("</?b>", "", inside)).split())
        assert (found[r.page_id].text, found[r.page_id].n_chars) == (want, len(want))


@pytest.mark.parametrize("wrapper", [
    "class='overflow-hidden'", "aria-hidden='false'", "class='has-sidebar'", "class=\"elementor-widget wide\"",
    "class='widget'", "id=sidebar", "data-hidden=no class='x'"])
def test_no_name_of_a_wrapper_removes_the_article(wrapper):
    text = f"<p>{LONG}</p><p>{LONG} {LONG}</p>"
    want = f"{LONG} {LONG} {LONG}"
    assert main_text.main_text(f"<body><nav>Home</nav><div {wrapper}>{text}</div></body>") == want
    assert main_text.main_text(f"<div {wrapper}><article><h2>Head</h2>{text}</article></div>") == f"Head {want}"
    assert main_text.main_text(f"<p>{LONG}</p><div {wrapper}><p>{LONG} {LONG}</p></div>") == want


@pytest.mark.parametrize("wrapper", ["hidden", "style='display: none'", "class='comments'"])
def test_hidden_parts_and_comments_stay_out(wrapper):
    page = f"<article><p>{LONG}</p></article><div {wrapper}><article><p>{LONG} {LONG}</p></article></div>"
    assert main_text.main_text(page) == LONG


@pytest.mark.parametrize("wrapper", ["article", "article class='has-sidebar'", "div class='with-comments'><article", "form id=f><main"])
@pytest.mark.parametrize("around", [
    "<aside>{}</aside>", "<footer>{}</footer>", "<nav>{}</nav>", "<div id='cookie-banner'>{}</div>", "<div class='sidebar'>{}</div>",
    "<div class='ad-slot'>{}</div>", "<div id='user-comments'>{}</div>", "<section class='comment-thread'>{}</section>",
    "<div class=top_banner>{}</div>", "<div>{}</div>"])
def test_long_texts_around_an_article_stay_out(wrapper, around):
    card = around.format(f"<article><h3>Card</h3><p>{LONG}</p></article>" if "<div>" not in around else f"<p>{LONG}</p>")
    notice = around.format(f"<p>{LONG}</p><p>{LONG} {LONG}</p>" if "<div>" not in around else "Short.")
    article = f"<{wrapper}><h1>Head</h1><p>{LONG} {LONG}</p><p>Yes.</p><p>{LONG}</p>"
    want = f"Head {LONG} {LONG} Yes. {LONG}"
    end = "</main></form>" if "main" in wrapper else "</article></div>" if "div" in wrapper else "</article>"
    for page in (f"{card}{article}{end}{notice}", f"{notice}{article}{end}{card}"):
        assert main_text.main_text(f"<body>{page}</body>") == want


def test_a_table_of_many_rows_is_read_in_seconds():
    rows = "".join(f"<tr><td>{k}</td><td>{LONG if k % 3 else 'no'}</td></tr>" for k in range(40_000))
    begin = time.process_time()
    assert LONG in main_text.main_text(f"<body><div><table>{rows}</table></div></body>")
    assert time.process_time() - begin < 20


def test_minimum_cut_is_the_cheapest_labelling():
    noise = np.random.default_rng(2)
    for _ in range(60):
        scores = noise.normal(size=7).tolist()
        edges = [(int(a), int(b), float(w)) for a, b, w in zip(*noise.integers(0, 7, (2, 9)), noise.random(9)) if a != b]

        def cost(labels):
            return (sum(max(s, 0) if not keep else max(-s, 0) for s, keep in zip(scores, labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        least = min(cost([n >> k & 1 for k in range(7)]) for n in range(128))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(least)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_clean_documents(spark, data_root, source):
    docs = start = spark.read.parquet(str(data_root / source / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, str(data_root / source)).checkpoint()
        assert docs.dtypes == start.dtypes
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= before
    assert docs.where("text IS NULL OR text = '' OR n_chars != length(text)").count() == 0
    packed = corpus_pipeline.run(spark, str(data_root / source))
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.where("octet_length(ids) / 4 = length AND length > 0").count() == packed.count()
