"""The two decision rules and the per-hit derived fields.

Hit rule: the hit's group defaults to 'none' and auto-login to false. A hit
is excluded when its exclusion entry is an object with at least one key.
Groups 'full' and 'none' need review unless auto-login or excluded; groups
'part', 'full' and 'none' are otherwise allowed; every other group text is
unknown. The rule never yields 'deny'.

Payment rule: no hits is 'empty'; hits that all carry a non-empty bypass
name make 'bypass'; otherwise the hits without a bypass name decide, deny
over review over allow, and 'empty' when none of those occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions import json as J

# Groups the hit rule knows, and those of them that need review.
KNOWN_GROUPS = ("part", "full", "none")
REVIEW_GROUPS = ("full", "none")

EXCLUSION = "$.searchCheckResultsExclusionList"


def hit_resolution(group_raw: Column, auto_login: Column, excluded: Column) -> Column:
    """Resolution of one hit from its raw group text, auto-login flag and exclusion flag."""
    group = F.coalesce(group_raw, F.lit("none"))
    return (
        F.when(group.isin(*REVIEW_GROUPS) & ~auto_login & ~excluded, F.lit("review"))
        .when(group.isin(*KNOWN_GROUPS), F.lit("allow"))
        .otherwise(F.lit("unknown"))
    )


def match_struct(m: Column, j: Column) -> Column:
    """Derived fields of one element of a hit's match array."""
    algorithm = J.get(m, "$.algorithm")
    return F.struct(
        j.cast("int").alias("match_index"),
        F.coalesce(algorithm, F.lit("unknown")).alias("algorithm"),
        F.coalesce(J.get(m, "$.value"), F.lit("")).alias("match_value"),
        F.coalesce(J.get(m, "$.paymentField"), F.lit("")).alias("match_payment_field"),
        F.coalesce(J.get(m, "$.paymentValue"), F.lit("")).alias("match_payment_value"),
        F.coalesce(F.char_length(algorithm), F.lit(0)).alias("algorithm_length"),
        F.to_json(m).alias("match_json"),
    )


def hit_struct(h: Column, i: Column) -> Column:
    """Every field derived from one raw hit, including its matches.

    Text defaults follow the stored tables ('' for list code, name and group,
    false for auto-login) while the rule reads the raw values.
    """
    list_code = J.get(h, "$.listCode")
    name = J.get(h, "$.nameFigurant")
    group = J.get(h, "$.presidentGroup")
    auto_text = J.get(h, "$.autoLogin")
    auto_login = F.coalesce(auto_text == F.lit("true"), F.lit(False))
    exclusion = J.object_at(h, EXCLUSION)
    excluded = F.coalesce(F.size(exclusion) > 0, F.lit(False))
    phrases = J.get(h, EXCLUSION + ".phrasesToExclude", "array<string>")
    has_exclusion = F.coalesce(F.size(phrases) > 0, F.lit(False))
    bypass_raw = J.get(h, "$.bypassName")
    bypass_name = F.nullif(F.trim(bypass_raw), F.lit(""))
    matches = J.array_at(h, "$.match")
    return F.struct(
        i.cast("int").alias("hit_index"),
        list_code.alias("list_code_raw"),
        F.coalesce(list_code, F.lit("")).alias("list_code"),
        name.alias("name_raw"),
        F.coalesce(name, F.lit("")).alias("name_figurant"),
        group.alias("president_group_raw"),
        F.coalesce(group, F.lit("")).alias("president_group"),
        auto_login.alias("auto_login"),
        J.json_text(h, "$.autoLogin").alias("auto_login_json"),
        (auto_text.isNull() | auto_text.isin("true", "false")).alias("auto_login_valid"),
        hit_resolution(group, auto_login, excluded).alias("resolution"),
        (bypass_raw.isNotNull() & (bypass_raw != F.lit(""))).alias("bypassed"),
        bypass_raw.alias("bypass_raw"),
        bypass_name.alias("bypass_name"),
        F.when(bypass_name.isNotNull(), F.lit("yes")).otherwise(F.lit("no")).alias("is_bypass"),
        has_exclusion.alias("has_exclusion"),
        F.coalesce(F.array_join(phrases, "; "), F.lit("")).alias("exclusion_phrase"),
        F.coalesce(F.array_join(phrases, ";"), F.lit("")).alias("exclusion_phrase_raw"),
        F.coalesce(J.json_text(h, EXCLUSION + ".nameList"), F.lit("")).alias("exclusion_name_list"),
        J.get(h, EXCLUSION + ".nameList").alias("exclusion_name_raw"),
        J.present_but_not_array(h, EXCLUSION + ".phrasesToExclude").alias("phrases_not_array"),
        J.present_but_not_array(h, "$.match").alias("match_not_array"),
        F.coalesce(F.size(matches), F.lit(0)).alias("match_count"),
        F.transform(matches, match_struct).alias("matches"),
        F.to_json(h).alias("hit_json"),
    )


HITS = "$.searchCheckResultKCKH"


def hits_array(doc: Column) -> Column:
    """The raw hits as array<variant>: [] when the key is missing, NULL when it is not an array."""
    empty = F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>")
    return F.when(~J.present(doc, HITS), empty).otherwise(J.array_at(doc, HITS))


def hit_structs(doc: Column) -> Column:
    """The hits of a response document as array<struct> (see hits_array for NULL)."""
    return F.transform(hits_array(doc), hit_struct)


def payment_resolution(hits: Column) -> Column:
    """Payment rule over an array of hit structs (see module docstring)."""
    active = F.filter(hits, lambda x: ~x["bypassed"])

    def any_res(word: str) -> Column:
        return F.exists(active, lambda x: x["resolution"] == F.lit(word))

    return (
        F.when(hits.isNull(), F.lit(None).cast("string"))
        .when(F.size(hits) == 0, F.lit("empty"))
        .when(F.forall(hits, lambda x: x["bypassed"]), F.lit("bypass"))
        .when(any_res("deny"), F.lit("deny"))
        .when(any_res("review"), F.lit("review"))
        .when(any_res("allow"), F.lit("allow"))
        .otherwise(F.lit("empty"))
    )


def rules_of_hits(hits: Column) -> Column:
    """The different rules (kind, rule) that spare a payment's hits from review: bypass names and exclusion lists."""
    bypass = F.transform(F.filter(hits, lambda x: x["bypassed"]), lambda x: F.struct(
        F.lit("bypass").alias("kind"), x["bypass_raw"].alias("rule")))
    exclusion = F.transform(F.filter(hits, _names_exclusion), lambda x: F.struct(
        F.lit("exclusion").alias("kind"), x["exclusion_name_raw"].alias("rule")))
    return F.array_distinct(F.concat(bypass, exclusion))


def _names_exclusion(hit: Column) -> Column:
    """Whether the hit's exclusion list has a name: a JSON string that is not empty."""
    return hit["exclusion_name_list"].startswith('"') & (hit["exclusion_name_list"] != F.lit('""'))


def carries_rule(hit: Column, kind: Column, rule: Column) -> Column:
    """Whether a hit carries the given rule (see rules_of_hits)."""
    bypass = (kind == "bypass") & hit["bypassed"] & (hit["bypass_raw"] == rule)
    return bypass | ((kind == "exclusion") & _names_exclusion(hit) & (hit["exclusion_name_raw"] == rule))


def without_rule(hits: Column, kind: Column, rule: Column) -> Column:
    """The hits as they would be if one rule were switched off, with the fields that payment_resolution reads."""
    def switched(x: Column) -> Column:
        off = carries_rule(x, kind, rule)
        plain = hit_resolution(x["president_group_raw"], x["auto_login"], F.lit(False))
        return F.struct((x["bypassed"] & ~((kind == "bypass") & off)).alias("bypassed"),
                        F.when((kind == "exclusion") & off, plain).otherwise(x["resolution"]).alias("resolution"))
    return F.transform(hits, switched)


def bypass_flag(hits: Column) -> Column:
    """'empty' without hits, 'yes' when any hit has a non-empty bypass name, else 'no'."""
    return (
        F.when(hits.isNull(), F.lit(None).cast("string"))
        .when(F.size(hits) == 0, F.lit("empty"))
        .when(F.exists(hits, lambda x: x["bypassed"]), F.lit("yes"))
        .otherwise(F.lit("no"))
    )


def list_codes(hits: Column) -> Column:
    """Distinct non-null list codes of all hits, ascending by code point; [] when none."""
    codes = F.filter(F.transform(hits, lambda x: x["list_code_raw"]), lambda c: c.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(codes)), F.array().cast("array<string>"))
