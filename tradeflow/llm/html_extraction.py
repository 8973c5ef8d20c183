"""Main text of web pages by deducing each host's page template.

Pages of one host are filled-in copies of a few templates.  Each container tag,
told apart by its class or id, gets an occurrence vector: how often it stands
in each of the host's pages.  Tags with equal vectors form an equivalence
class, and the classes that cover most pages, nested by the pages' own order,
are the template.  Each template tag opens a slot for the text right inside it.  Slots
are judged once per host, from all its pages: the article where the template
has one, else every slot that is not made of links and does not say the same on
every page.  A chosen slot is taken with all that is nested in it.  Text in a
container outside the template stays too.

Some tags and names, such as ``form`` or ``sidebar``, hint at what surrounds an
article.  A hint counts for nothing where a host's pages show otherwise: a
container that holds most of their text, with next to nothing outside, is never
left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradeflow.llm.text import materialize

# Share of a host's pages that a template class covers, and tags in a class, at least.
CLASS_PAGES = 0.5
CLASS_TAGS = 2

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^>"'])*)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Tags that do not end a block of text.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article aside body center details dialog div dl fieldset footer form header main menu nav ol section table ul".split())
ARTICLES = {"article", "main"}
NUMBERED = re.compile(r"[0-9]")

# Tags, and words in a class, id or role, of what surrounds an article.
AROUND = set("aside button dialog footer form label menu nav".split())
AROUND_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "commentlist cookie cookies discussion footer gdpr menu modal nav navbar navigation newsletter notice notification popup promo "
    "promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar".split()
)
AROUND_ARTICLES = set("ad advert advertisement comment promo recommended related reply sponsored".split())
HEADER_NAMES = {"header", "masthead", "topbar"}

# Words that may stand beside these in one name, as in ad-slot or main-nav.
NEUTRAL = set("area bar block bottom box button buttons container form inner item left links list main panel posts right section slot top unit widget wrap wrapper".split())
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

# A hinted container is spared if it holds more than this share of the text and this many times
# what lies outside all of them, on at least this share of a host's pages.
SPARED_SHARE = 0.5
SPARED_TIMES = 4
SPARED_PAGES = 0.1


def _named(names: list[str], wanted: set[str]) -> bool:
    """Whether a whole name says one of the wanted words: ad-slot is an ad, share-price is not for sharing."""
    split = [{word.lower() for word in WORDS.findall(name)} for name in names]
    return any(words & wanted and words <= wanted | NEUTRAL for words in split)


def _open_tag(tag: str, attributes: str, in_article: bool, spared: Collection[str]) -> tuple[str, bool]:
    """The tag's key in a template, and whether it hints at something around an article and isn't spared."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
    each = " ".join(names.values()).split()
    headed = not in_article and (tag == "header" or _named(each, HEADER_NAMES))
    named = tag not in ("body", "main") and _named(each, AROUND_ARTICLES if tag == "article" else AROUND_NAMES)
    around = tag in AROUND or headed or named
    name = names.get("class") or names.get("id") or ""
    if around or tag in ARTICLES:  # names such as post-123 differ on every page
        name = " ".join(word for word in name.split() if not NUMBERED.search(word))
    key = f"{tag}.{name}"
    return key, around and key not in spared


def texts_in_page(html: str, spared: Collection[str] = ()) -> Iterator[tuple[list[tuple[str, str, bool]], str, bool, bool]]:
    """(open tags, text, starts a block, is in a link) for every stretch of text and every opened tag.

    An open tag is (name, key, around).  Unclosed tags end with the tag around
    them; end tags without a start are ignored.  ``spared`` are keys of tags
    that are never around an article on this host.
    """
    stack: list[tuple[str, str, bool]] = []
    at, fresh, articles, links = 0, True, 0, 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            yield stack, html[at : m.start()], fresh, links > 0
            fresh = False
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            yield stack, " ", fresh, links > 0
        if not tag or tag in EMPTY and tag != "hr":
            continue
        fresh = fresh or tag not in INLINE
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag in INLINE or tag == "hr":
            continue
        elif m[2]:
            if any(name == tag for name, _, _ in stack):
                while True:
                    name = stack.pop()[0]
                    articles -= name in ARTICLES
                    if name == tag:
                        break
                links = 0
        else:
            if stack and stack[-1][0] == tag and tag in ("p", "li"):
                stack.pop()
            stack.append((tag, *_open_tag(tag, m[4], articles > 0, spared)))
            articles += tag in ARTICLES
            yield stack, "", fresh, False
    if at < len(html):
        yield stack, html[at:], fresh, links > 0


def _hints_in_page(html: str) -> tuple[dict[str, list[int]], int, int]:
    """By key of a hinted container: characters inside it and their hash; then those of the page, and outside of all.

    Characters in links don't count.
    """
    found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    total = outside = 0
    for stack, text, _, linked in texts_in_page(html):
        text = text.strip()
        if text and not linked:
            total += len(text)
            hinted = {key for _, key, around in stack if around}
            outside += len(text) * (not hinted)
            for key in hinted:
                found[key][0] += len(text)
                found[key][1] = xxh64_intdigest(text.encode("utf-8", "replace"), found[key][1]) >> 1
    return found, total, outside


def _tags_in_page(html: str, spared: Collection[str]) -> dict[str, list]:
    """By container key: times opened, characters right inside, of these in links, hash of the text, around, article."""
    found: dict[str, list] = defaultdict(lambda: [0, 0, 0, 0, False, False])
    for stack, text, _, linked in texts_in_page(html, spared):
        if not text:
            name, key, around = stack[-1]
            if name in CONTAINERS:
                tag = found[key]
                tag[0] += 1
                tag[4] |= any(outer[2] for outer in stack)
                tag[5] |= name in ARTICLES
        elif text := text.strip():
            inner = next((key for name, key, _ in reversed(stack) if name in CONTAINERS), None)
            if inner:
                tag = found[inner]
                tag[1] += len(text)
                tag[2] += len(text) * linked
                tag[3] = xxh64_intdigest(text.encode("utf-8", "replace"), tag[3]) >> 1
    return found


def main_text(html: str | None, slots: dict[str, bool] | None = None, spared: Collection[str] = ()) -> str:
    """Text blocks of a page, one a line, without the template's slots that are not main text.

    slots: by container key, whether the template's slot is main text.  A page
    with no text in a chosen one gives all that is not around an article.
    """
    html, slots = html or "", slots or {}
    parts: list[tuple[bool, str]] = []
    kept: list[tuple[bool, str]] = []
    skipped = found = False
    for stack, text, fresh, _ in texts_in_page(html, spared):
        skipped |= fresh
        if not text or any(around for _, _, around in stack):
            continue
        parts.append((skipped, text))
        chosen = any(slots.get(key) for _, key, _ in stack)
        found |= chosen and not text.isspace()
        if chosen or next((key for name, key, _ in reversed(stack) if name in CONTAINERS), None) not in slots:
            kept.append((skipped, text))
        skipped = False
    blocks: list[list[str]] = []
    for fresh, text in kept if found else parts:
        if fresh or not blocks:
            blocks.append([])
        blocks[-1].append(text)
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def spared_containers(pages: DataFrame) -> DataFrame:
    """(of, spared): for hosts of (host, html) the hinted containers that hold their pages' own text."""

    def task(batches):
        for batch in batches:
            rows = []
            for i, html in enumerate(batch.column("html")):
                found, total, outside = _hints_in_page(html.as_py() or "")
                rows += [(i, key, inside, said, total, outside) for key, (inside, said) in found.items()]
            columns = list(zip(*rows)) or [[]] * 6
            at = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(at), pa.array(columns[1], pa.string()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["host", "key", "inside", "said", "total", "outside"],
            )

    found = pages.select("host", "html").mapInArrow(task, "host string, key string, inside long, said long, total long, outside long")
    found = found.groupBy("host", "key").agg(
        F.count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("inside", "total", "outside")),
        ((F.min("said") == F.max("said")) & (F.count("*") > 1)).alias("constant"),
    )
    most = (F.col("inside") > SPARED_SHARE * F.col("total")) & (F.col("inside") > SPARED_TIMES * F.col("outside"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("all_pages")).withColumnRenamed("host", "of")
    kept = found.where(most & ~F.col("constant")).join(hosts, F.col("host") == F.col("of"))
    return kept.where(F.col("pages") >= SPARED_PAGES * F.col("all_pages")).groupBy("of").agg(F.collect_list("key").alias("spared"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(of, slots): for each host of (host, id, html, spared) the template's container keys and which hold main text."""

    def task(batches):
        for batch in batches:
            rows = [(i, key, *tag) for i, html in enumerate(batch.column("html")) for key, tag in _tags_in_page(html.as_py() or "", batch.column("spared")[i].as_py() or ()).items()]
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.string(), *[pa.int64()] * 4, pa.bool_(), pa.bool_()]
            at = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(at), batch.column("page").take(at), *(pa.array(c, k) for c, k in zip(columns[1:], kinds))],
                ["host", "page", "key", "times", "chars", "linked", "said", "around", "article"],
            )

    page = F.xxhash64("id", "html").alias("page")
    tags = pages.select("host", page, "html", "spared").mapInArrow(
        task, "host string, page long, key string, times long, chars long, linked long, said long, around boolean, article boolean"
    )
    tags = tags.groupBy("host", "key").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        (F.max("times") == 1).alias("single"),
        (2 * F.sum("linked") > F.sum("chars")).alias("links"),
        ((F.min("said") == F.max("said")) & (F.count("*") > 2)).alias("constant"),
        F.max("around").alias("around"),
        F.max("article").alias("article"),
    )
    classes = tags.groupBy("host", "vector", "pages").agg(
        F.collect_list(F.struct("key", "single", "links", "constant", "around", "article")).alias("tags")
    )
    hosts = pages.groupBy("host").agg(F.count("*").alias("all_pages")).withColumnRenamed("host", "of")
    classes = classes.join(hosts, F.col("host") == F.col("of"))
    valid = (F.size("tags") >= CLASS_TAGS) & (F.col("pages") >= CLASS_PAGES * F.col("all_pages"))
    template = classes.where(valid).groupBy("of").agg(F.flatten(F.collect_list("tags")).alias("tags"))
    is_article = lambda tag: tag["article"] & tag["single"] & ~tag["around"]
    main = lambda tag: F.when(F.exists("tags", is_article), is_article(tag)).otherwise(~(tag["around"] | tag["links"] | tag["constant"]))
    return template.select("of", F.transform("tags", lambda tag: F.struct(tag["key"].alias("key"), main(tag).alias("main"))).alias("slots"))


def extract_pages(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every row; a null or empty page has the empty text.

    Pages whose address names no host share one template.  Repeated rows stay;
    other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, HOST, 1), F.lit("")))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    spared = materialize(spark, spared_containers(pages), "spared")
    pages = pages.join(spared, F.col("host") == F.col("of"), "left").drop("of")
    templates = materialize(spark, deduce_templates(pages), "templates")

    def task(batches):
        for batch in batches:
            known, texts = {}, []
            for host, html, slots, spared in zip(*(batch.column(name) for name in ("host", "html", "slots", "spared"))):
                if host not in known:
                    known[host] = {slot["key"]: slot["main"] for slot in slots.as_py() or []}, spared.as_py() or ()
                texts.append(main_text(html.as_py(), *known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    joined = pages.join(templates, F.col("host") == F.col("of"), "left").select("id", "url", "host", "html", "slots", "spared")
    return joined.mapInArrow(task, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string")


def page_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page with its main text."""
    found = extract_pages(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
