"""Text rules: identifiers, prefixes, return reasons, status names, URLs and landing links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES
from tallyspark.functions.jsonpath import variant_path, variant_text

WHITESPACE = r"^[\s ]+|[\s ]+$"


def strip_ws(value: Column) -> Column:
    """Trim surrounding white space of every kind (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(value, WHITESPACE, "")


def is_blank(value: Column) -> Column:
    """True for NULL or white-space-only text."""
    return value.isNull() | (strip_ws(value) == "")


def clean_identifier(value: Column) -> Column:
    """An id as text cut at the first '.', so '123.0' reads '123'; surrounding white space removed."""
    return F.substring_index(strip_ws(value.cast("string")), ".", 1)


def ensure_prefix(value: Column, prefix: str, test: str | None = None) -> Column:
    """Add ``prefix`` to non-null values that do not start with ``test`` (default the prefix itself)."""
    test = prefix if test is None else test
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        value.startswith(test), value).otherwise(F.concat(F.lit(prefix), value))


def account_id_with_prefix(value: Column) -> Column:
    """Facebook ad account ids carry 'act_'."""
    return ensure_prefix(value, "act_")


def team_with_prefix(value: Column) -> Column:
    """Team names carry 'Team ' unless they already start with 'Team'."""
    return ensure_prefix(value, "Team ", "Team")


def split_return_reason(value: Column) -> tuple[Column, Column]:
    """(reason, detail): the first and second '/'-separated parts; detail is NULL without a '/'."""
    parts = F.split(value, "/")
    return F.get(parts, 0), F.get(parts, 1)


def null_tokens(value: Column, tokens: Sequence[str] = DEFAULT_RULES.null_tokens) -> Column:
    """Read placeholder tokens such as 'nan' and 'None' as NULL."""
    return F.when(~value.isin(*tokens), value)


def resize_avatar_url(value: Column, size: str = "500x500") -> Column:
    """Rewrite every ``image_size=WxH`` query value to ``size``."""
    return F.regexp_replace(value, r"image_size=\d+x\d+", f"image_size={size}")


def decode_account_status(code: Column, names=DEFAULT_RULES.account_status_names) -> Column:
    """Facebook account status code to its name; unknown codes give NULL."""
    mapping = F.create_map(*[x for k, v in names for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code.cast("int"))


def _url_query(url: Column) -> Column:
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def query_param(url: Column, name: str) -> Column:
    """First value of query parameter ``name`` that is non-blank after URL-decoding ('+' is a space).

    A ``%`` that starts no escape stands for itself beside valid escapes. Text whose escapes are no UTF-8 stays
    undecoded. No such value gives NULL.
    """
    pairs = F.split(_url_query(url), "&")
    named = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    raw = F.transform(named, lambda p: F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
    decoded = F.transform(raw, lambda v: F.coalesce(
        F.try_url_decode(F.regexp_replace(v, "%(?![0-9A-Fa-f]{2})", "%25")), F.regexp_replace(v, r"\+", " ")))
    kept = F.filter(decoded, lambda v: v.isNotNull() & (strip_ws(v) != ""))
    return F.when(url.isNotNull(), F.get(kept, 0))


UTM_FIELDS = ("utm_source", "utm_medium", "utm_campaign", "utm_term")


def utm_params(url: Column) -> dict[str, Column]:
    """The four UTM parameters of a link as named columns."""
    return {name: query_param(url, name) for name in UTM_FIELDS}


def _nonempty_object(value: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return text.startswith("{") & (text != "{}")


def creative_link(record: Column) -> tuple[Column, Column]:
    """(link, origin) of an ad creative held as ``VARIANT``.

    The story spec's ``link_data`` when it is a non-empty object, else its ``video_data``; a non-empty
    call-to-action link there gives origin 'object_story_spec'. Otherwise the first
    ``asset_feed_spec.link_urls`` element's ``website_url`` gives 'asset_feed_spec'. Else both are NULL.
    A non-empty ``link_data`` without a link never falls back to ``video_data``.
    """
    link_data = variant_path(record, ["object_story_spec", "link_data"])
    video_data = variant_path(record, ["object_story_spec", "video_data"])
    spec = F.when(_nonempty_object(link_data), link_data).otherwise(video_data)
    story_link = variant_text(variant_path(spec, ["call_to_action", "value", "link"]))
    feed_link = variant_text(F.try_variant_get(record, "$.asset_feed_spec.link_urls[0].website_url", "variant"))
    link = F.coalesce(story_link, feed_link)
    origin = (F.when(story_link.isNotNull(), F.lit("object_story_spec"))
              .when(feed_link.isNotNull(), F.lit("asset_feed_spec")))
    return link, origin


def post_link(record: Column) -> Column:
    """Landing link of a page post: its non-empty call-to-action link, else the last http(s) token of
    the message, else NULL."""
    cta = variant_text(variant_path(record, ["call_to_action", "value", "link"]))
    message = F.try_variant_get(record, "$.message", "string")
    last_url = F.try_element_at(F.regexp_extract_all(message, F.lit(r"(https?://\S+)"), 1), F.lit(-1))
    return F.coalesce(cta, last_url)
