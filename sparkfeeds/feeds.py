"""Declarative descriptions of the seven demand-planning feeds.

A feed is data, not code: the target table, how each target column is derived from
the feed's headers, and how the export file is read. One generic load
(``sparkfeeds.plans.loads.load_feed``) turns any spec into a single scan and projection.

Column rules (``ColumnRule.kind``):

``text``       clean(source): missing words to NULL, outer spaces trimmed
``decimal``    DECIMAL(15,4) of the source text
``bigint``     BIGINT of the source text, fractions truncated
``double``     DOUBLE of the cleaned source text
``timestamp``  TIMESTAMP of cleaned 'yyyy-MM-dd HH:mm:ss' text, read as UTC
``tag``        the constant source tag
``loaded_at``  the load time, one value per load
``null``       a typed NULL placeholder for a column with no source
"""

from __future__ import annotations

from dataclasses import dataclass

from sparkfeeds import schemas
from sparkfeeds.functions.cleaning import MISSING_WORDS

SOURCE_TAG = "DEMAND PLANNING"


@dataclass(frozen=True)
class ColumnRule:
    target: str
    kind: str
    source: str | None = None


@dataclass(frozen=True)
class FeedSpec:
    """How one export feed becomes one target table."""

    name: str
    table: str
    file_key: str
    default_file: str
    rules: tuple[ColumnRule, ...]
    separator: str = ","
    source_tag: str = SOURCE_TAG
    # Cells equal to one of these words are missing; a feed may keep some, e.g. 'NA'.
    missing_words: tuple[str, ...] = MISSING_WORDS
    # Fail the load on text that does not convert, instead of storing NULL.
    strict: bool = False

    @property
    def mapped_headers(self) -> tuple[str, ...]:
        """Source headers the load reads, in first-use order, without repeats."""
        seen: list[str] = []
        for rule in self.rules:
            if rule.source is not None and rule.source not in seen:
                seen.append(rule.source)
        return tuple(seen)


def _text(target: str, source: str | None = None) -> ColumnRule:
    return ColumnRule(target, "text", source or target)


def _null(*targets: str) -> tuple[ColumnRule, ...]:
    return tuple(ColumnRule(t, "null") for t in targets)


_TAG = ColumnRule("source_system", "tag")
_LOADED = ColumnRule("date_created", "loaded_at")


def uom_conversion_spec(source_unit_header: str = "mu_uom_target") -> FeedSpec:
    """The unit-conversion feed; ``uom_src`` is read from ``source_unit_header``.

    By default both unit columns read the target unit, as the original load does; pass
    'mu_uom_src' to load the sales unit into ``uom_src`` instead.
    """
    return FeedSpec(
        name="uom_feed",
        table=schemas.UOM_CONVERSION,
        file_key="uom_file",
        default_file="uom_csv.csv",
        rules=(
            _text("product_name", "mu_product_name"),
            _text("uom_src", source_unit_header),
            _text("uom_target", "mu_uom_target"),
            ColumnRule("conv_factor", "decimal", "mu_conv_factor"),
            _text("note", "mu_note"),
            _TAG,
            _LOADED,
        ),
    )


UOM = uom_conversion_spec()

_COPIES_PRODUCT = tuple(
    _text(f"mpd_{c}_copy")
    for c in ("product_name", "brand", "therapeutic_area", "evg_flag", "ftc_flag", "taf_tdf_flag", "npi_mature_flag")
)

PRODUCT_DETAIL = FeedSpec(
    name="product_detail_feed",
    table=schemas.PRODUCTS,
    file_key="product_detail_file",
    default_file="product_detail_csv.csv",
    rules=(
        *_null("productid"),
        _text("productname", "mpd_product_name"),
        _text("therapeuticclass", "mpd_therapeutic_area"),
        *_null("productdesc", "product_family"),
        _text("evg_flag", "mpd_evg_flag"),
        _text("ftc_flag", "mpd_ftc_flag"),
        _text("taf_tdf_flag", "mpd_taf_tdf_flag"),
        _text("npi_mature_flag", "mpd_npi_mature_flag"),
        _TAG,
        *_null("valid_from", "valid_to", "is_valid"),
        _LOADED,
        # dp_alt_product_name has no rule: conforming to the table fills it with NULL.
        *_null(
            "created_by",
            "lastupdatedby",
            "lastupdatedon",
            "patent_expiration_us",
            "patent_expiration_eu",
            "is_product_strategy",
            "demand_outlook_uom",
        ),
        *_COPIES_PRODUCT,
    ),
)

LOCATION = FeedSpec(
    name="location_feed",
    table=schemas.COUNTRY,
    file_key="location_file",
    default_file="location_csv.csv",
    rules=(
        *_null(
            "countryid",
            "iso_numeric_code",
            "iso_country_code2",
            "iso_country_code3",
            "iso_country_name",
            "iso_country_formal_name",
            "region_name",
            "sub_region_name",
            "gvault_country_code",
            "gvault_country_name",
            "gpid_country_name",
            "lastupdatedby",
            "lastupdatedon",
        ),
        _TAG,
        _LOADED,
        *_null("created_by", "excl_fr_regulatory_constraint"),
        _text("ml_cluster"),
        *(_text(f"ml_{c}_copy") for c in ("country_code", "country", "sub_region", "region", "cluster")),
    ),
)

REMAP = FeedSpec(
    name="remap_feed",
    table=schemas.REMAP_RULES,
    file_key="preprocess_file",
    default_file="preprocess_csv.csv",
    rules=tuple(
        _text(f"mprep_{c}")
        for c in (
            "country_src",
            "product_name_src",
            "sku_src",
            "country_target",
            "product_name_target",
            "sku_target",
            "note",
        )
    ),
)

_MASTER_ATTRIBUTES = (
    "sku",
    "country",
    "sku_detail",
    "product_name",
    "primary_uom",
    "mto_mts_flag",
    "partner_flag",
    "tender_flag",
    "sample_flag",
    "other_flag",
    "sku_status",
    "mat_type",
    "exclude_flag",
    "note",
)

MASTER_KEY_COLUMNS = (
    "mp_part_num_country_code",
    "mp_part_num_country",
    "mp_prod_country",
    "mp_prod_country_code",
    "mp_sub_region",
    "mp_region",
    "mp_country_code",
    "mp_global_sku_segment",
    "mp_region_sku_segment",
    "mp_cluster",
)

SKU_MASTER = FeedSpec(
    name="sku_master_feed",
    table=schemas.MASTER_PRODUCT,
    file_key="product_file",
    default_file="product_csv.csv",
    rules=(
        *_null("f_mp_id"),
        *(_text(a, f"mp_{a}") for a in _MASTER_ATTRIBUTES),
        *_null(*(f"custom_field_{i}" for i in range(1, 16))),
        _LOADED,
        *_null("created_by"),
        *(_text(c) for c in MASTER_KEY_COLUMNS),
    ),
)

OPEN_ORDERS = FeedSpec(
    name="open_order_feed",
    table=schemas.FUTURE_ACTUALS,
    file_key="future_orders_file",
    default_file="future_orders_csv.csv",
    rules=(
        _text("duedate", "line_schedule_ship_date"),
        _text("partnumber", "product_number"),
        _text("country", "ship_to_location_country"),
        _text("product", "product_name"),
        ColumnRule("futureactuals", "bigint", "ordered_quantity_sales_uom"),
        *_null("created_date", "created_by", "modified_date", "modified_by"),
        _text("sales_uom_code"),
        _text("standard_uom_code"),
        _text("customer_name"),
    ),
)

_FORECAST_TIMESTAMPS = ("sdate", "last_update_date", "published_date", "etl_added_ts", "load_date")
_FORECAST_DOUBLES = ("level5", *schemas.FORECAST_MEASURES, "batch_id")


def _forecast_rule(column: str) -> ColumnRule:
    if column in _FORECAST_TIMESTAMPS:
        kind = "timestamp"
    elif column in _FORECAST_DOUBLES:
        kind = "double"
    else:
        kind = "text"
    return ColumnRule(column, kind, column.upper())


FORECAST = FeedSpec(
    name="forecast_feed",
    table=schemas.FORECAST,
    file_key="forecast_data_file",
    default_file="forecastdata.csv",
    rules=tuple(_forecast_rule(f.name) for f in schemas.target_schema(schemas.FORECAST, with_row_id=False).fields),
)

# The six reference loads in their fixed run order, then the opt-in forecast load.
REFRESH_ORDER: tuple[FeedSpec, ...] = (UOM, PRODUCT_DETAIL, LOCATION, REMAP, SKU_MASTER, OPEN_ORDERS)
ALL_FEEDS: tuple[FeedSpec, ...] = (*REFRESH_ORDER, FORECAST)
FEEDS_BY_NAME: dict[str, FeedSpec] = {spec.name: spec for spec in ALL_FEEDS}
