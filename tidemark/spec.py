"""Declarative description of a loadable entity and the layer schemas derived from it.

One frozen :class:`EntitySpec` replaces the per-entity tables and hand-written
procedures of a classic staged warehouse load. Every phase (landing, extract,
stage, load, checks) reads column lists, widths, required fields and keys from
the spec, so a new entity is a new spec, not new code.

Layers, in the order rows flow through them::

    src  (all text, as received)
    raw  (typed, keyed, deduplicated)
    stg  (raw plus validation flags and the change fingerprint)
    hold (rows missing a required field, retried on the next run)
    dw   (type-1 warehouse: latest valid version of every key)
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
DATE = "date"
AMOUNT = "amount"


@dataclass(frozen=True)
class BusinessColumn:
    """One business column: its name, typed kind and declared landing width."""

    name: str
    kind: str = STRING
    width: int = 20

    def spark_type(self, precision: int, scale: int) -> T.DataType:
        if self.kind == DATE:
            return T.DateType()
        if self.kind == AMOUNT:
            return T.DecimalType(precision, scale)
        return T.StringType()


# Date layouts accepted when typing landed text, tried in this order.
DEFAULT_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyyMMdd",
    "M/d/yyyy",
    "yyyy/MM/dd",
    "yyyy-MM-dd HH:mm:ss",
)


@dataclass(frozen=True)
class EntityTables:
    """The tables an entity is loaded from.

    ``files`` lists its files, one load run each. ``records`` holds their
    records as text; without it, each row of ``files`` carries the file's CSV
    text in ``content``. An entity without ``warehouse`` and ``hold`` starts
    from nothing.
    """

    files: str
    records: str | None = None
    warehouse: str | None = None
    hold: str | None = None


@dataclass(frozen=True)
class EntitySpec:
    """Everything the loader needs to know about one entity.

    ``business_columns`` are in table order; that order is also the order of
    the change fingerprint (followed by the source-system column).
    """

    name: str
    natural_key: str
    business_columns: tuple[BusinessColumn, ...]
    required: tuple[str, ...]
    source_system: str = "CSV-IMPORT"
    source_system_column: str = "SourceSystem"
    source_system_width: int = 50
    key_column: str = "AlternateKey"
    surrogate_key: str = "ClaimSK"
    hash_column: str = "RowHash"
    load_date_column: str = "LoadDate"
    amount_precision: int = 18
    amount_scale: int = 2
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS
    null_safe_hash: bool = False
    max_records_per_file: int = 150_000
    dw_required: tuple[str, ...] = field(default=())
    tables: EntityTables | None = None

    # ----- column lists -------------------------------------------------
    @property
    def business_names(self) -> list[str]:
        return [c.name for c in self.business_columns]

    @property
    def text_columns(self) -> list[str]:
        """The landed fields, all text: business columns then the source system."""
        return self.business_names + [self.source_system_column]

    @property
    def widths(self) -> dict[str, int]:
        w = {c.name: c.width for c in self.business_columns}
        w[self.source_system_column] = self.source_system_width
        return w

    @property
    def hash_columns(self) -> list[str]:
        return self.business_names + [self.source_system_column]

    @property
    def core_columns(self) -> list[str]:
        """Key, source system and typed business columns, shared by raw, stg, hold and dw."""
        return [self.key_column, self.source_system_column] + self.business_names

    @property
    def dw_not_null(self) -> list[str]:
        base = [self.surrogate_key, self.key_column, self.natural_key]
        extra = list(self.dw_required or self.required)
        tail = ["IsCurrent", "EffectiveStartDate", "LastUpdatedDate"]
        return base + [c for c in extra if c not in base] + tail

    @property
    def dw_unique_keys(self) -> list[str]:
        return [self.surrogate_key, self.key_column, self.natural_key]

    # ----- schemas ------------------------------------------------------
    def _core_fields(self) -> list[T.StructField]:
        fields = [
            T.StructField(self.key_column, T.BinaryType()),
            T.StructField(self.source_system_column, T.StringType()),
        ]
        for c in self.business_columns:
            fields.append(T.StructField(c.name, c.spark_type(self.amount_precision, self.amount_scale)))
        return fields

    def src_schema(self) -> T.StructType:
        """The landing layout: every field as text, then the landing time."""
        fields = [T.StructField(c, T.StringType()) for c in self.text_columns]
        fields.append(T.StructField(self.load_date_column, T.TimestampNTZType()))
        return T.StructType(fields)

    def csv_schema(self) -> T.StructType:
        """The file layout read from CSV: every field as text."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.text_columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType(self._core_fields() + [T.StructField(self.load_date_column, T.TimestampNTZType())])

    def stg_schema(self) -> T.StructType:
        return T.StructType(
            self.raw_schema().fields
            + [
                T.StructField("PipelineID", T.LongType()),
                T.StructField("IsError", T.BooleanType()),
                T.StructField("HoldReason", T.StringType()),
                T.StructField("DataChangeCode", T.IntegerType()),
                T.StructField(self.hash_column, T.BinaryType()),
            ]
        )

    def hold_schema(self) -> T.StructType:
        return T.StructType(
            self._core_fields()
            + [
                T.StructField("InsertDate", T.TimestampNTZType()),
                T.StructField("HoldReason", T.StringType()),
            ]
        )

    def dw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.surrogate_key, T.LongType())]
            + self._core_fields()
            + [
                T.StructField("IsCurrent", T.BooleanType()),
                T.StructField("EffectiveStartDate", T.TimestampNTZType()),
                T.StructField("EffectiveEndDate", T.TimestampNTZType()),
                T.StructField("LastUpdatedDate", T.TimestampNTZType()),
                T.StructField("PipelineID", T.LongType()),
                T.StructField(self.hash_column, T.BinaryType()),
            ]
        )

    @property
    def dw_columns(self) -> list[str]:
        return [f.name for f in self.dw_schema().fields]

    @property
    def hold_columns(self) -> list[str]:
        return [f.name for f in self.hold_schema().fields]


# The healthcare claim entity: nine business columns in table order.
CLAIM = EntitySpec(
    name="Claim",
    natural_key="ClaimID",
    business_columns=(
        BusinessColumn("ClaimID"),
        BusinessColumn("MemberID"),
        BusinessColumn("ProviderID"),
        BusinessColumn("ServiceFromDate", DATE),
        BusinessColumn("ServiceToDate", DATE),
        BusinessColumn("PaidAmount", AMOUNT),
        BusinessColumn("BilledAmount", AMOUNT),
        BusinessColumn("ClaimStatus"),
        BusinessColumn("AdjudicationDate", DATE),
    ),
    required=("MemberID", "ProviderID"),
    tables=EntityTables("feed_files", "claim_feed", "claim_warehouse", "claim_hold"),
)

# Health-plan members, received as roster files.
MEMBER = EntitySpec(
    name="Member",
    natural_key="MemberID",
    business_columns=(
        BusinessColumn("MemberID"),
        BusinessColumn("FullName", width=80),
        BusinessColumn("BirthDate", DATE),
        BusinessColumn("PlanCode"),
        BusinessColumn("CoverageFrom", DATE),
        BusinessColumn("CoverageTo", DATE),
    ),
    required=("BirthDate", "PlanCode"),
    surrogate_key="MemberSK",
    tables=EntityTables("member_files"),
)

# Every entity the library loads, by the source table name of the load configuration.
ENTITIES = {spec.name: spec for spec in (CLAIM, MEMBER)}
