"""URL filter: hand-written rules first, then a tree of path templates per host.

Paths are reduced to templates: digits become ``#``, rare segments among many
siblings become ``*``, and siblings whose share of blocked pages does not
differ significantly from each other's share one branch ``~``.  A template is
blocked if the smoothed share of blocked pages among its labelled ones is high.
Pages are labelled by what they hold and by telling words in their URLs, so
that hosts without a rule have labels too.
All steps after the first grouping work on distinct paths with counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.tables import LOWER, UPPER, read
from sentiflow.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

MAX_BRANCHES = 50  # beyond so many siblings, those with less than an equal share are variable
SIMILAR_Z = 1.96  # standard errors within which two shares count as equal
PRIOR_SHARE, PRIOR_PAGES = 0.1, 5  # smoothing: so many pages with this share of blocked ones
BLOCK_SHARE = 0.5

# Words in URLs that speak of spam, gambling, adult content or advertising, where they stand by themselves.
TELLING_WORDS = ("adserver", "ads", "adult", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling",
                 "jackpot", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")

HIDDEN = r"(?is)<(script|style|nav|header|footer)\b.*?</\1>|<!--.*?-->"  # parts of a page that are not its text
BLOCK_TAGS = r"(?i)</?(?:p|br|li|ul|ol|div|h[1-6]|t[dhr]|table|article|section|blockquote)\b[^>]*>|\n"
MIN_LETTERS = 200
MIN_LETTER_SHARE = 0.8  # of all characters but blanks
MAX_REPEATED_BLOCKS = 0.3  # share of paragraphs that the page has already
ONE_WORD = r"(?i)\b(\p{L}++)(?:\s++\1\b){9}"  # ten times the same word


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def first_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(str(r)), -len(r.host), str(r)))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def telling_word(url: Column) -> Column:
    """The first of ``TELLING_WORDS`` in a host or path; empty if there is none."""
    return F.regexp_extract(url, rf"(?i)(?<![\p{{L}}])({'|'.join(TELLING_WORDS)})(?![\p{{L}}])", 1)


def is_poor(html: Column) -> Column:
    """Whether a page has little text, or much of it is symbols or repeated; null for a null page."""
    blocks = F.split(F.regexp_replace(html, HIDDEN, "\n"), BLOCK_TAGS)
    blocks = F.transform(blocks, lambda b: F.trim(F.regexp_replace(F.regexp_replace(b, "<[^>]*>", ""), "&nbsp;|&#160;", " ")))
    blocks = F.filter(blocks, lambda b: b != "")

    def judged(blocks: Column) -> Column:
        text = F.regexp_replace(F.array_join(blocks, "\n"), r"&(?:amp|lt|gt|quot);", "&")
        letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", ""))
        return ((letters < MIN_LETTERS) | (letters < MIN_LETTER_SHARE * F.length(F.regexp_replace(text, r"\s+", "")))
                | (F.size(blocks) - F.size(F.array_distinct(blocks)) > MAX_REPEATED_BLOCKS * F.size(blocks))
                | text.rlike(ONE_WORD))

    # An array of one keeps the paragraphs from being cut out again for each measure.
    return F.when(html.isNotNull(), F.get(F.transform(F.array(blocks), judged), F.lit(0)))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct paths (host, segments, n, n_labelled, n_blocked).

    The tree grows by one level at a time.  A branch is done when none of its
    paths has a further segment, or when a single path is left in it.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "n_labelled", "n_blocked")]
    tree, depth, done = cut_lineage(paths.withColumn("template", F.col("host"))), 0, []
    while True:
        grows = tree.groupBy("template").agg(((F.max(F.size("segments")) > depth) & (F.count("*") > 1)).alias("grows"))
        tree = cut_lineage(tree.join(grows, "template"))
        done.append(tree.filter("not grows").drop("grows"))
        tree = tree.filter("grows").drop("grows")
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, done)
        tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(depth)), F.lit("")))
        branches = tree.groupBy("template", "segment").agg(*counts)
        nodes = branches.groupBy("template").agg(
            F.count("*").alias("n_branches"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "n_labelled", "n_blocked")])
        share = F.col("all_n_blocked") / F.nullif("all_n_labelled", F.lit(0))
        off = F.abs(F.col("n_blocked") / F.nullif("n_labelled", F.lit(0)) - share)
        error = F.sqrt(share * (1 - share) / F.nullif("n_labelled", F.lit(0)))
        few = (F.col("n_branches") > MAX_BRANCHES) & (F.col("n") * F.col("n_branches") < F.col("all_n"))
        branch = F.when(few, "*").when(off <= SIMILAR_Z * error, "~").otherwise(F.col("segment"))
        named = branches.join(nodes, "template").select("template", "segment", branch.alias("branch"))
        tree = (tree.join(named, ["template", "segment"])
                .withColumn("template", F.concat_ws("/", "template", "branch")).drop("branch", "segment"))
        depth += 1


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The verdict ``allow`` or ``block`` for every row, with its host, path, rule and template.

    A rule decides for the URLs that it fits; the templates decide for the rest.
    They learn from all pages: one is labelled as blocked if its URL holds a
    telling word or its ``html_col`` is poor, and a page without HTML has the
    label of its rule, if any.  Hosts with too few labelled pages to be blocked by
    themselves share a tree; those with a telling word in their names have another.
    A template without labelled pages is allowed.  A null URL, or one without
    ``://``, has an empty host and path, and no label.  Repeated rows are judged
    alike and count as often as they occur, an empty table gives an empty one, and
    columns not named here are not read.  ``rules`` is a short hand-written
    list: each one becomes part of an expression.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    poor = is_poor(F.col(html_col)) if html_col in pages.columns else F.lit(None).cast("boolean")
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), poor.alias("poor"))
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda s: s != "")
    rows = (parts.withColumn("fit", first_rule(F.col("host"), F.col("path"), rules))
            .withColumn("segments", segments))
    blocked = F.when(F.col("host") != "", F.when(telling_word(F.concat("host", "path")) != "", True)
                     .otherwise(F.coalesce("poor", F.col("fit.verdict") == "block")))
    paths = cut_lineage(rows.withColumn("blocked", blocked).groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("blocked").alias("n_labelled"), F.count_if("blocked").alias("n_blocked")))
    few = F.sum("n_labelled") < PRIOR_PAGES
    shared = F.when(telling_word(F.col("host")) != "", "*telling*").otherwise("*")
    roots = paths.groupBy("host").agg(
        F.when(few & (F.col("host") != ""), shared).otherwise(F.col("host")).alias("root"))
    paths = paths.join(roots, "host")
    tree = path_templates(paths.groupBy(F.col("root").alias("host"), "segments").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_labelled", "n_blocked")]))
    purity = (F.sum("n_blocked") + PRIOR_SHARE * PRIOR_PAGES) / (F.sum("n_labelled") + PRIOR_PAGES)
    templates = tree.groupBy("template").agg(purity.alias("blocked_share"))
    judged = tree.join(templates, "template").select(F.col("host").alias("root"), "segments", "template", "blocked_share")
    judged = paths.select("host", "root", "segments").join(judged, ["root", "segments"]).drop("root")
    method = F.when(F.col("blocked_share") > BLOCK_SHARE, "block").otherwise("allow")
    return (rows.join(judged, ["host", "segments"])
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", method).alias("verdict"), "template", "blocked_share"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with templates learned from all pages."""
    return judge_urls(read(spark, data_dir, "pages"))
