"""Policy terms from the catalog: categories, their terms, element ids and rules.

Every lookup of the per-GUID detail documents is an equi-join on the GUID,
one per stage, instead of one request per term or rule.  A bad entity goes
to the stage's error output; the rest of the stage continues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.functions.text import strip_all_whitespace

POLICY_CATEGORY = "Policy Terms"
ELEMENT_ATTRIBUTE = "element id"
RULE_FIELDS = ("attributes.trigger", "attributes.name", "attributes.action")
# Error codes of the harvest's own validation.
ERR_MISSING_FIELD, ERR_CATEGORY_SEARCH, ERR_NO_TABLES, ERR_TERM_FETCH, ERR_CATEGORY_FETCH = 1, 2, 3, 4, 5

TERM_SCHEMA = ("struct<attributes: struct<name: string, customAttributes: string>, "
               "relationshipAttributes: struct<classifications: array<struct<displayText: string>>, "
               "dataProtectionRules: array<struct<guid: string>>>>")
CUSTOM_ATTRIBUTES_SCHEMA = "array<struct<name: string, values: array<struct<value: string>>>>"


def select_categories(search_rows: DataFrame, name: str = POLICY_CATEGORY) -> DataFrame:
    """Category-search entities named exactly ``name``; ``ok`` when the GUID is present."""
    c = search_rows.filter((F.col("request_kind") == "category_search") & (F.col("display_text") == name))
    return c.select("request_key", "position", "guid", "display_text",
                    (F.col("guid").isNotNull() & (F.col("guid") != "")).alias("ok"))


def category_errors(categories: DataFrame) -> DataFrame:
    return categories.filter(~F.col("ok")).select(
        F.lit(ERR_MISSING_FIELD).alias("error_code"), F.col("display_text").alias("display_text"),
        F.col("guid").alias("guid"))


def expand_terms(categories: DataFrame, details: DataFrame) -> DataFrame:
    """Term GUIDs of each ok category with an ok detail, in list order."""
    cats = categories.filter("ok").select(F.col("guid").alias("category_guid")).distinct()
    det = details.filter((F.col("request_kind") == "category") & F.col("ok")).select(
        F.col("guid").alias("category_guid"), "entity")
    terms = F.from_json(F.col("entity"), "struct<relationshipAttributes: struct<terms: array<struct<guid: string>>>>")
    j = cats.join(det, "category_guid").select(
        "category_guid", F.posexplode(terms["relationshipAttributes"]["terms"]).alias("position", "_t"))
    return j.select("category_guid", F.col("position").cast("int").alias("position"),
                    F.col("_t.guid").alias("term_guid")) \
        .filter(F.col("term_guid").isNotNull() & (F.col("term_guid") != ""))


def category_fetch_errors(categories: DataFrame, details: DataFrame) -> DataFrame:
    cats = categories.filter("ok").select("guid", "display_text").distinct()
    okd = details.filter((F.col("request_kind") == "category") & F.col("ok")).select("guid")
    return cats.join(okd, "guid", "left_anti").select(
        F.lit(ERR_CATEGORY_FETCH).alias("error_code"), "display_text", "guid")


def _terms_with_details(expanded: DataFrame, details: DataFrame) -> DataFrame:
    terms = expanded.select(F.col("term_guid").alias("guid")).distinct()
    det = details.filter(F.col("request_kind") == "term").select("guid", "ok", "entity")
    return terms.join(det, "guid", "left")


def extract_policy_terms(expanded: DataFrame, details: DataFrame, attribute: str = ELEMENT_ATTRIBUTE) -> DataFrame:
    """Qualifying terms with their element id, name, classifications and rule GUIDs."""
    t = _terms_with_details(expanded, details).filter(F.col("ok"))
    e = F.from_json(F.col("entity"), TERM_SCHEMA)
    parsed = t.select("guid", e.alias("_e"))
    ca_text = F.col("_e.attributes.customAttributes")
    ca = F.from_json(ca_text, CUSTOM_ATTRIBUTES_SCHEMA)
    wanted = attribute.lower().replace(" ", "").replace("\t", "")
    matching = F.filter(ca, lambda a: (F.lower(strip_all_whitespace(a["name"])) == F.lit(wanted))
                        & (F.size(a["values"]) > 0))
    last = F.try_element_at(matching, F.lit(-1))
    classes = F.array_join(F.filter(F.transform(F.col("_e.relationshipAttributes.classifications"),
                                                lambda c: c["displayText"]),
                                    lambda x: x.isNotNull() & (x != "")), "|")
    rules = F.filter(F.transform(F.col("_e.relationshipAttributes.dataProtectionRules"), lambda r: r["guid"]),
                     lambda x: x.isNotNull() & (x != ""))
    good_ca = F.try_parse_json(ca_text).isNotNull() & ca.isNotNull()
    rows = parsed.filter(good_ca).select(
        "guid", last.alias("_last"), F.col("_e.attributes.name").alias("policy_name"),
        F.coalesce(classes, F.lit("")).alias("classifications"),
        F.coalesce(rules, F.array().cast("array<string>")).alias("rule_guids"))
    return rows.filter(F.col("_last").isNotNull()).select(
        "guid", F.get(F.col("_last")["values"], 0)["value"].alias("policy_term_id"), "policy_name", "classifications",
        "rule_guids")


def term_errors(expanded: DataFrame, details: DataFrame) -> DataFrame:
    """Terms whose detail failed or whose customAttributes is missing or malformed (code 4)."""
    t = _terms_with_details(expanded, details)
    ca_text = F.from_json(F.col("entity"), TERM_SCHEMA)["attributes"]["customAttributes"]
    bad = ~F.coalesce(F.col("ok"), F.lit(False)) | ca_text.isNull() | F.try_parse_json(ca_text).isNull() \
        | F.from_json(ca_text, CUSTOM_ATTRIBUTES_SCHEMA).isNull()
    return t.filter(bad).select(F.lit(ERR_TERM_FETCH).alias("error_code"),
                                F.lit(None).cast("string").alias("display_text"), "guid")


def attach_rules(policy_terms: DataFrame, details: DataFrame, fields: Sequence[str] = RULE_FIELDS) -> DataFrame:
    """Each policy term with its resolved rules joined as 'f1~f2~f3|...' in rule order."""
    links = policy_terms.select("guid", F.posexplode("rule_guids").alias("pos", "rule_guid"))
    rules = details.filter((F.col("request_kind") == "rule") & F.col("ok")).select(
        F.col("guid").alias("rule_guid"),
        F.concat_ws("~", *[F.coalesce(F.get_json_object("entity", "$." + f), F.lit("")) for f in fields])
        .alias("rule_text"))
    resolved = links.join(rules, "rule_guid")
    joined = resolved.groupBy("guid").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "rule_text"))),
                                 lambda x: x["rule_text"]), "|").alias("data_protection_rule"))
    return policy_terms.join(joined, "guid", "left").select(
        "guid", "policy_term_id", "policy_name", "classifications",
        F.coalesce(F.col("data_protection_rule"), F.lit("")).alias("data_protection_rule"))
