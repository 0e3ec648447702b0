"""Event files: one JSON object per file in each pod's event folder.

The service writes every successful request as a file ``<32 hex>.json``.
Files are in one of two layouts: the current one (voice, language, emotion and
speech settings) or the legacy one (client and host context, marked by a
``service`` field). A file counts as an event only when its name ends in
``.json`` and its whole body is one JSON object; everything else (temporary
copies, half-written bodies, arrays, non-JSON) is rejected with a reason.

Event-file rows have the columns ``folder, file_name, written_at, body``; they
come from the ``event_files`` table or from a real folder via
:func:`read_event_folder`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxlake.functions import json as J
from voxlake.functions.time import event_time
from voxlake.session import path_exists
from voxlake.sources.files import list_files, with_bodies

EVENT_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Fields both layouts write.
SHARED_FIELDS = [
    ("timestamp", "double"), ("datetime", "string"), ("request_id", "string"),
    ("text", "string"), ("length", "int"), ("filename", "string"),
    ("file_size", "string"), ("voice_provider", "string"),
    ("processing_time", "double"), ("success", "boolean"),
]
# Fields only the current layout writes.
CURRENT_FIELDS = [
    ("voice_selection", "string"), ("language_selected", "string"),
    ("emotion_selected", "string"), ("speed", "double"), ("pitch", "double"),
    ("volume", "int"),
]
# Fields only the legacy layout writes.
LEGACY_FIELDS = [
    ("service", "string"), ("version", "string"), ("method", "string"),
    ("endpoint", "string"), ("client_ip", "string"), ("user_agent", "string"),
    ("output_format", "string"), ("conversion_tool", "string"),
    ("hostname", "string"), ("platform", "string"),
]
EVENT_FIELDS = SHARED_FIELDS + CURRENT_FIELDS + LEGACY_FIELDS
EVENT_FIELD_TYPES = dict(EVENT_FIELDS)

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType(),
                "int": T.IntegerType(), "boolean": T.BooleanType()}

EVENT_SCHEMA = T.StructType([
    T.StructField(name, _SPARK_TYPES[dtype]) for name, dtype in EVENT_FIELDS
])

FILE_COLUMNS = ("folder", "file_name", "written_at")


def is_event_name(file_name="file_name"):
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(".json")


def event_variants(files: DataFrame, keep: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Valid events only: the ``keep`` columns plus ``event``, the body as VARIANT.

    The body is parsed once. Invalid rows are dropped by an ``inline`` over a
    zero-or-one element array rather than a filter, because the optimizer
    would copy the parse into a pushed-down filter and parse twice.
    """
    keep = list(keep)
    parsed = (files.filter(is_event_name())
              .select(*keep, J.single_json("body").alias("_v")))
    kept = F.struct(*[F.col(c) for c in keep], F.col("_v").alias("event"))
    return parsed.select(F.inline(F.when(J.is_object("_v"), F.array(kept))))


def typed_fields(event_col: str = "event", fields: Iterable[str] | None = None) -> list:
    names = [n for n, _ in EVENT_FIELDS] if fields is None else list(fields)
    return [J.field(event_col, n, EVENT_FIELD_TYPES[n]).alias(n) for n in names]


def events(files: DataFrame, fields: Iterable[str] | None = None,
           keep: Sequence[str] = FILE_COLUMNS, legacy_flag: bool = False,
           with_event_time: bool = False) -> DataFrame:
    """Typed events from event-file rows, one row per valid file.

    ``fields`` selects which event fields to extract (all 26 by default); asking
    only for what a report needs keeps the per-row work small. Fields are read
    by name: absent or JSON null gives NULL, and nothing is defaulted.
    """
    v = event_variants(files, keep)
    cols = [F.col(c) for c in keep] + typed_fields("event", fields)
    if legacy_flag:
        cols.append(J.has_field("event", "service").alias("is_legacy"))
    if with_event_time:
        cols.append(event_time(J.field("event", "timestamp", "double")).alias("event_time"))
    return v.select(*cols)


def with_verdict(files: DataFrame, keep: Sequence[str] = (*FILE_COLUMNS, "body")) -> DataFrame:
    """Event-file rows with ``event`` (the parsed body, or NULL), ``is_event`` and ``reason``.

    ``reason`` says why a row is not an event, the first that applies: 'name'
    (not ending in .json), 'empty' (blank body), 'unparseable' or 'not_object'
    (valid JSON of another type); it is NULL for events. The body is parsed
    once, in its own projection, and the verdict is built on that column.
    """
    name_ok = F.coalesce(F.col("file_name").endswith(".json"), F.lit(False))
    blank = F.coalesce(F.col("body").rlike(r"^[\p{IsWhite_Space}\x{FEFF}]*$"), F.lit(True))
    parsed = files.select(*keep, name_ok.alias("_name_ok"), blank.alias("_blank"),
                          J.single_json("body").alias("_v"))
    judged = parsed.select(*keep, "_name_ok", "_blank", "_v", J.is_object("_v").alias("_obj"))
    is_event = F.col("_name_ok") & F.col("_obj")
    reason = (F.when(~F.col("_name_ok"), "name").when(F.col("_blank"), "empty")
              .when(F.col("_v").isNull(), "unparseable").when(~F.col("_obj"), "not_object"))
    return judged.select(*keep, F.when(is_event, F.col("_v")).alias("event"),
                         is_event.alias("is_event"), reason.alias("reason"))


def read_event_folder(spark: SparkSession, path: str) -> DataFrame:
    """Event-file rows from a real folder tree (for example ``srv``), empty files included.

    ``folder`` is a file's folder below ``path`` and ``written_at`` its
    modification time. A missing folder gives no rows.
    """
    found = with_bodies(list_files(spark, path), path).filter("body is not null")
    return found.select("file_name", "folder", "written_at", "body")


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Event-file rows of a data root: its table ``event_files.parquet``, or else its folder tree ``event_files``."""
    table = f"{root.rstrip('/')}/event_files.parquet"
    if path_exists(spark, table):
        return spark.read.schema(EVENT_FILE_SCHEMA).parquet(table)
    return read_event_folder(spark, f"{root.rstrip('/')}/event_files")
