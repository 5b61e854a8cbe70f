"""Main text of web pages by deducing each host's page template.

Markup tags and short blocks of text are tokens. Tokens that occur equally
often on every page of a host share an occurrence vector and form an
equivalence class; classes that most pages have make up the host's template.
What a page has between the template's tokens are its slots, and the slots of
the article are its text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.web import url_host
from lodgeflow.llm.common import join_counted, stored

#: Elements whose content is no text of the page.
RAW = "script style noscript template svg math iframe object canvas textarea select title".split()
#: Elements that hold navigation, notices and the like.
ASIDE = "nav footer aside form button dialog menu fieldset figure".split()[:-1]
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark what surrounds an article.
AROUND = re.compile(r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|"
                    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toc|sidebar|side-?bar|widget|footer|header|masthead|topbar|toolbar|"
                    r"comments?|disqus|respond|replies|share|sharing|social|related|recommended|contentinfo|complementary)(?:$|[^a-z])")
#: Names of what holds reader comments, which can be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|comments?-?(?:list|area|section|thread)|disqus(?:_thread)?|replies)(?:$|\s)")
#: A class of tokens belongs to the template if this share of the host's pages has it, and at least so many.
SHARE, LEAST_PAGES = 0.5, 4
#: Parts that a host's classes are dealt out in to meet its number of pages.
PARTS = 64

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


def _blocks(page: str) -> Iterator[tuple[str, str | None, bool, bool, tuple[list, ...]]]:
    """The page as (tag token, text, around, article, named): tags have no text, blocks of text no tag.

    ``around`` is true inside elements that surround an article, ``article``
    inside article or main. ``named`` has an item for each enclosing element
    whose class, id or role says that it surrounds an article; it is emptied if
    the element turns out to hold one. Elements that are left open end with
    their parent.
    """
    open_: list[tuple[str, bool, bool, tuple[list, ...]]] = [("", False, False, ())]
    text: list[str] = []
    at = 0

    def flush() -> str | None:
        whole = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        return whole or None

    for m in _PART.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE and not (m["more"] and not m["end"] and AROUND.search(" ".join(filter(None, _names(m["more"]))).lower())):
            if m["end"] and tag and open_[-1][0] == tag:  # an inline element that was taken for a surrounding one
                if block := flush():
                    yield "", block, *open_[-1][1:]
                open_.pop()
            continue
        if block := flush():
            yield "", block, *open_[-1][1:]
        if m["end"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), None)
            if depth is not None:
                del open_[depth:]
            yield f"</{tag}>", None, False, False, ()
        else:
            names = " ".join(filter(None, _names(m["more"]))).lower()
            if tag not in VOID and not m["more"].endswith("/"):
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_[-1][0] == tag:
                    open_.pop()
                _, around, article, named = open_[-1]
                around = around or tag in ASIDE or tag == "header" and not article or bool(m["more"] and _HIDDEN.search(m["more"]))
                if tag in ("article", "main"):
                    article = True
                    for element in named:
                        element.clear()
                elif names and tag not in ("html", "head", "body") and AROUND.search(names):
                    named = (*named, [COMMENTS.search(names) is not None])
                open_.append((tag, around, article, named))
            yield f"<{tag} {names}>", None, False, False, ()
    if at < len(page):
        text.append(page[at:])
    if block := flush():
        yield "", block, *open_[-1][1:]


def _names(attributes: str) -> list[str]:
    return [a or b or c for a, b, c in _NAMES.findall(attributes)] if "=" in attributes else []


def _token(part: str, text: bool) -> int:
    """A hash of a tag or block of text as a signed 64-bit number; it is odd for text. 0 stands for the page as a whole."""
    x = xxhash.xxh64_intdigest(part.encode("utf-8", "replace")) & ~1 | text
    return x - (1 << 64) if x >> 63 else x


def _host() -> Column:
    return F.coalesce(F.lower(url_host("url")), F.lit("")).alias("host")


def page_templates(pages: DataFrame) -> DataFrame:
    """(host, texts): the text blocks, as tokens, that belong to each host's template; no row for hosts without one.

    Copies are no evidence for a template: pages with one url and pages with
    equal texts count once for a host. An occurrence vector is kept as the
    exclusive-or of a hash of page and count over all pages, so it needs no
    memory that grows with the host. A class must have markup in it, which its
    texts are nested in.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tokens, counts = [], [], []
            for page in batch.column("html").to_pylist():
                parts = [_token(tag or text, not tag) for tag, text, *_ in _blocks(page or "")]
                count = {0: 1, **Counter(parts)}
                texts.append(_token(" ".join(str(x) for x in parts if x % 2), True))
                tokens.append(list(count))
                counts.append(list(count.values()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("address"), pa.array(texts, pa.int64()), pa.array(tokens, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                                             ["host", "address", "texts", "token", "n"])

    address = F.when(F.col("url").isNotNull(), F.xxhash64(F.substring_index("url", "#", 1))).alias("address")
    seen = pages.select(_host(), address, "html").mapInArrow(run, "host string, address long, texts long, token array<long>, n array<int>")
    # the least of all copies, so that repeated runs see the same one
    seen = seen.groupBy("host", F.coalesce("address", "texts").alias("address")).agg(F.min(F.struct("texts", "token", "n")).alias("least")).select("host", "least.*")
    seen = seen.groupBy("host", "texts").agg(F.min(F.struct("token", "n")).alias("least"))
    tokens = seen.select("host", "texts", F.inline(F.arrays_zip("least.token", "least.n")).alias("token", "n"))
    tokens = tokens.groupBy("host", "token").agg(F.bit_xor(F.xxhash64("texts", "n")).alias("vector"), F.count("*").alias("pages"))
    text = F.col("token") % 2 != 0
    classes = tokens.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector").agg(
        F.first("pages").alias("pages"), F.max(F.when(F.col("token") == 0, F.col("pages"))).alias("host_pages"),
        F.count_if(~text & (F.col("token") != 0)).alias("tags"), F.collect_list(F.when(text, F.col("token"))).alias("texts"))
    # a host's classes are dealt out in parts, each of which meets the host's number of pages
    hosts = classes.where("host_pages is not null").select("host", "host_pages", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = classes.drop("host_pages").withColumn("part", F.pmod("vector", F.lit(PARTS)).cast("int"))
    valid = dealt.join(hosts, ["host", "part"]).where((F.col("pages") >= SHARE * F.col("host_pages")) & (F.col("tags") > 0))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))


def _without_named(blocks: list[tuple[str, tuple[list, ...]]]) -> list[str]:
    """The texts outside elements named as surrounding an article.

    One with half of all text or more is the article's own, unless its name
    says that it holds comments and there is other text.
    """
    sizes: Counter[int] = Counter()
    for text, named in blocks:
        sizes.update({id(element): len(text) for element in named if element})
    whole = sum(len(text) for text, _ in blocks)
    return [text for text, named in blocks if all(not element or sizes[id(element)] >= (whole if element[0] else whole / 2) for element in named)]


def main_text(page: str, template: set[int] | None) -> str:
    """The article of a page: of the blocks in the template's slots those inside article or main, or if there are none, all that are not around an article.

    Class names tell what else surrounds the article, such as comments and
    adverts, which differ from page to page and so are no part of a template.
    """
    inside, other = [], []
    for tag, text, around, article, named in list(_blocks(page)):
        if not tag and not around and (not template or _token(text, True) not in template):
            (inside if article else other).append((text, named))
    return " ".join(_without_named(inside or other))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; NULL or empty html gives an empty text.

    Pages without a url share one host. The pages of a large host
    stay spread over all tasks, where its template is sent.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", None if t is None else set(t)) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    rows = rows.withColumn("host", _host())
    hosts = rows.groupBy("host").agg(F.count("*").alias("uses")).join(page_templates(pages), "host", "left")
    joined = join_counted(rows, stored(hosts, "page-templates"), "host", "uses")
    return joined.select("page_id", "url", "html", "texts").mapInArrow(run, "page_id long, url string, text string, n_chars long")
