"""Parse exported chat documents into the nested storage schema and serialize them back."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nvl2,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.functions.columns import evaluate_once, first_matching_code
from tallyhouse.functions.json_text import parse_json_object
from tallyhouse.functions.times import format_timestamp, parse_timestamp
from tallyhouse.sources.schemas import CHAT_SCHEMA, SCHEMAS

DOCUMENT_SOURCES = ["messages", "chats"]

# Export schemas. Fields map to the stored columns by position, so their order must match.
_DATE_WRAPPER_TYPE = "struct<`$date` string>"
_ITEMS_TYPE = """array<struct<
    id_recurso bigint, nombre string, cantidad bigint, valor_estimado bigint, transporte string>>"""
MESSAGE_EXPORT_SCHEMA = f"""
    _id struct<`$oid` string>, chat_id string, timestamp {_DATE_WRAPPER_TYPE}, tipo_mensaje string,
    remitente_alias string, destinatario_alias string,
    contenido struct<
        tipo string, texto string, emojis array<string>, texto_original_hash string,
        propuesta_comercio struct<
            recursos_ofrecidos {_ITEMS_TYPE}, recursos_solicitados {_ITEMS_TYPE},
            medio_transporte string, validez_turnos bigint>,
        accion_juego struct<
            tipo_accion string, nombre_construccion string, detalle_extra string,
            costo_total bigint>,
        estrategia_compartida struct<
            objetivos_finales array<string>, turnos bigint, observaciones string>>,
    interacciones struct<
        likes_usuarios array<string>,
        denuncias array<struct<por_alias string, motivo string, timestamp {_DATE_WRAPPER_TYPE}>>>,
    estado string,
    moderacion struct<
        fecha_moderacion {_DATE_WRAPPER_TYPE}, moderador_alias string, razon string, accion_tomada string,
        sancion_aplicada struct<tipo string, duracion_silencio bigint>>"""
CHAT_EXPORT_SCHEMA = f"""
    _id string, fecha_creacion {_DATE_WRAPPER_TYPE},
    configuracion struct<
        permitir_mensajes_privados boolean, moderacion_activa boolean,
        max_caracteres_mensaje bigint, emojis_permitidos boolean>,
    participantes array<struct<
        alias string, fecha_union {_DATE_WRAPPER_TYPE}, activo boolean,
        denuncias_recibidas bigint, mensajes_enviados bigint>>,
    estadisticas struct<
        total_mensajes bigint, total_mensajes_publicos bigint, total_mensajes_privados bigint,
        total_likes bigint, total_denuncias bigint, ultimo_mensaje {_DATE_WRAPPER_TYPE}>,
    version_esquema string, fecha_ultima_actualizacion {_DATE_WRAPPER_TYPE}"""


def read_messages(lines: DataFrame) -> DataFrame:
    """Parse each message line of a dump into a `document`, or a `fault` code if it is invalid."""
    return _parse_documents(
        lines, "messages", MESSAGE_EXPORT_SCHEMA, SCHEMAS["messages"], "timestamp"
    )


def read_chats(lines: DataFrame) -> DataFrame:
    """Parse each chat line of a dump into a `document`, or a `fault` code if it is invalid."""
    return _parse_documents(
        lines,
        "chats",
        CHAT_EXPORT_SCHEMA,
        f"chat_id string, {CHAT_SCHEMA}",
        "fecha_creacion",
    )


def _parse_documents(
    lines: DataFrame, source: str, export_ddl: str, stored_ddl: str, time_field: str
) -> DataFrame:
    schema = StructType.fromDDL(export_ddl)
    json_fields, raw = col("given"), col("raw")

    def unwrap_field(name: str) -> Column:
        return _unwrap_extended_json(raw[name], schema[name].dataType)

    error_code = first_matching_code(
        UNREADABLE=json_fields.isNull(),
        MISSING_ID=unwrap_field("_id").isNull(),
        BAD_TIME=json_fields[time_field].isNotNull()
        & unwrap_field(time_field).isNull(),
    )
    # A struct cast matches fields by position, so it renames them at every nesting level.
    document = struct(*map(unwrap_field, schema.names)).cast(f"struct<{stored_ddl}>")
    return (
        lines.filter(col("source") == source)
        .withColumn("given", evaluate_once(parse_json_object(col("body"))))
        .withColumn("raw", evaluate_once(from_json("body", schema)))
        .withColumn("fault", error_code)
        .select(
            "line_id",
            "source",
            when(isnotnull("fault"), col("body")).alias("body"),
            "fault",
            when(isnull("fault"), document).alias("document"),
        )
    )


def _unwrap_extended_json(value: Column, data_type: DataType) -> Column:
    """Recursively replace Extended JSON `$oid` and `$date` wrappers with their values."""
    if not _has_wrapper(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _unwrap_extended_json(element, data_type.elementType)
        )
    if data_type.names == ["$oid"]:
        return value["$oid"]
    if data_type.names == ["$date"]:
        return parse_timestamp(value["$date"])
    fields = [
        _unwrap_extended_json(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def serialize_messages(messages: DataFrame) -> DataFrame:
    """Serialize each stored message to the JSON `body` of an export line.

    Null fields are omitted, except the recipient, which is an explicit null for public messages.
    """
    body = col("body")
    stored_columns = StructType.fromDDL(SCHEMAS["messages"]).names
    serialized_df = _serialize_documents(
        messages, struct(*stored_columns), MESSAGE_EXPORT_SCHEMA
    )
    public_body = concat(
        left(body, length(body) - 1), lit(',"destinatario_alias":null}')
    )
    return serialized_df.select(nvl2("recipient", body, public_body).alias("body"))


def serialize_chats(games: DataFrame) -> DataFrame:
    """Serialize each game's chat, if it has one, to the JSON `body` of an export line."""
    games_with_chat = games.filter(isnotnull("chat"))
    return _serialize_documents(
        games_with_chat, struct("game_id", "chat.*"), CHAT_EXPORT_SCHEMA
    ).select("body")


def _serialize_documents(
    df: DataFrame, stored_struct: Column, export_ddl: str
) -> DataFrame:
    df = df.withColumn("stored", stored_struct)
    document = _wrap_extended_json(
        col("stored"), df.schema["stored"].dataType, StructType.fromDDL(export_ddl)
    )
    return df.withColumn(
        "body", evaluate_once(to_json(document, {"ignoreNullFields": "true"}))
    )


def _wrap_extended_json(
    value: Column, stored_type: DataType, export_type: DataType
) -> Column:
    """Convert a stored value to the export schema, wrapping IDs and timestamps as Extended JSON."""
    if not _has_wrapper(export_type):
        return value.cast(export_type)
    if isinstance(export_type, ArrayType):
        element_types = stored_type.elementType, export_type.elementType
        return transform(
            value, lambda element: _wrap_extended_json(element, *element_types)
        )
    if export_type.names == ["$oid"]:
        fields = [value.alias("$oid")]
    elif export_type.names == ["$date"]:
        fields = [format_timestamp(value).alias("$date")]
    else:
        fields = [
            _wrap_extended_json(
                value[stored.name], stored.dataType, exported.dataType
            ).alias(exported.name)
            for stored, exported in zip(stored_type, export_type, strict=True)
        ]
    return when(value.isNotNull(), struct(*fields))


def _has_wrapper(data_type: DataType) -> bool:
    return "$" in data_type.simpleString()


def refused(documents: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw body, for quarantine."""
    return documents.filter(isnotnull("fault")).select(
        "line_id", "source", "body", col("fault").alias("outcome")
    )


def accepted(documents: DataFrame) -> DataFrame:
    """Return the valid documents as table rows, each with its `line_id`."""
    return documents.filter(isnull("fault")).select("document.*", "line_id")


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `line_id`.

    Spark keeps only one row per key in each task before the shuffle, so a document with many
    versions does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(desc("line_id")))
    return (
        versions.withColumn("_newest", row_number).filter("_newest = 1").drop("_newest")
    )
