"""Serialized point messages (protobuf wire format) to and from points.

The message layout must match the producers' for the bytes to decode, so
its field numbers are stated here as they are on the wire:

    TSKey       { string major_key = 1; string minor_key_string = 2; }
    Data        { oneof data_point { float float_val = 3; double double_val = 4;
                  int32 int_val = 5; string categorical_val = 6; int64 long_val = 7;
                  string num_as_string = 8; } }
    TSDataPoint { TSKey key = 1; Data data = 2; google.protobuf.Timestamp timestamp = 3;
                  map<string, string> metadata = 4; bool is_a_gap_fill_message = 5; }

Decoding runs per Arrow batch in ``mapInPandas`` on the executors; bytes
that do not parse are skipped (and counted in the reject output).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA_FIELDS = [
    ("float_val", 3, "FLOAT"), ("double_val", 4, "DOUBLE"), ("int_val", 5, "INT32"),
    ("categorical_val", 6, "STRING"), ("long_val", 7, "INT64"), ("num_as_string", 8, "STRING"),
]
DATA_STRUCT = (
    "struct<double_val:double,float_val:float,int_val:int,long_val:bigint,"
    "categorical_val:string,num_as_string:string>"
)


def point_message_class():
    """The TSDataPoint message class, built from descriptors at run time."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory, timestamp_pb2

    fd = descriptor_pb2.FieldDescriptorProto
    pool = descriptor_pool.DescriptorPool()
    ts_file = descriptor_pb2.FileDescriptorProto()
    timestamp_pb2.DESCRIPTOR.CopyToProto(ts_file)
    pool.Add(ts_file)
    f = descriptor_pb2.FileDescriptorProto(
        name="ticksmith_points.proto", package="timeseries", syntax="proto3",
        dependency=["google/protobuf/timestamp.proto"],
    )
    key = f.message_type.add(name="TSKey")
    key.field.add(name="major_key", number=1, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
    key.field.add(name="minor_key_string", number=2, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
    data = f.message_type.add(name="Data")
    data.oneof_decl.add(name="data_point")
    for name, number, kind in DATA_FIELDS:
        data.field.add(name=name, number=number, type=getattr(fd, f"TYPE_{kind}"), label=fd.LABEL_OPTIONAL, oneof_index=0)
    pt = f.message_type.add(name="TSDataPoint")
    pt.field.add(name="key", number=1, type=fd.TYPE_MESSAGE, label=fd.LABEL_OPTIONAL, type_name=".timeseries.TSKey")
    pt.field.add(name="data", number=2, type=fd.TYPE_MESSAGE, label=fd.LABEL_OPTIONAL, type_name=".timeseries.Data")
    pt.field.add(name="timestamp", number=3, type=fd.TYPE_MESSAGE, label=fd.LABEL_OPTIONAL,
                 type_name=".google.protobuf.Timestamp")
    entry = pt.nested_type.add(name="MetadataEntry")
    entry.field.add(name="key", number=1, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL)
    entry.options.map_entry = True
    pt.field.add(name="metadata", number=4, type=fd.TYPE_MESSAGE, label=fd.LABEL_REPEATED,
                 type_name=".timeseries.TSDataPoint.MetadataEntry")
    pt.field.add(name="is_a_gap_fill_message", number=5, type=fd.TYPE_BOOL, label=fd.LABEL_OPTIONAL)
    pool.Add(f)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("timeseries.TSDataPoint"))


def encode_points(points: DataFrame, id_col: str = "seq") -> DataFrame:
    """Serialize points (``major_key, minor_key, ts, data, is_gap_fill,
    metadata``) into ``<id_col>, payload BINARY``."""
    rows = points.select(
        id_col, "major_key", "minor_key", F.unix_millis("ts").alias("ts_ms"), "data", "is_gap_fill", "metadata"
    )

    def encode(batches):
        cls = point_message_class()
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                m = cls()
                if rec.major_key is not None:
                    m.key.major_key = rec.major_key
                if rec.minor_key is not None:
                    m.key.minor_key_string = rec.minor_key
                if rec.ts_ms is not None and not pd.isna(rec.ts_ms):
                    ms = int(rec.ts_ms)
                    m.timestamp.seconds, m.timestamp.nanos = ms // 1000, (ms % 1000) * 1_000_000
                data = rec.data or {}
                for name, _, kind in DATA_FIELDS:
                    v = data.get(name)
                    if v is not None and not (isinstance(v, float) and pd.isna(v)):
                        # pandas may widen integer slots to floats
                        setattr(m.data, name, int(v) if kind.startswith("INT") else v)
                meta = rec.metadata
                pairs = meta.items() if isinstance(meta, dict) else (meta if meta is not None else [])
                for k, v in pairs:
                    m.metadata[k] = v if v is not None else ""
                m.is_a_gap_fill_message = bool(rec.is_gap_fill)
                out.append((getattr(rec, id_col), m.SerializeToString()))
            yield pd.DataFrame(out, columns=[id_col, "payload"])

    id_type = dict(points.dtypes)[id_col]
    return rows.mapInPandas(encode, f"{id_col} {id_type}, payload binary")


def decode_points(messages: DataFrame, payload: str = "payload", id_col: str = "seq") -> tuple[DataFrame, DataFrame]:
    """(points, rejects) from a column of serialized point messages.

    Points: ``<id_col>, major_key, minor_key, ts, data, is_gap_fill,
    metadata`` (null key or time where the message had none).  Rejects:
    ``<id_col>, payload`` of bytes that do not parse.
    """
    id_type = dict(messages.dtypes)[id_col]
    schema = (
        f"{id_col} {id_type}, ok boolean, major_key string, minor_key string, ts_ms bigint, "
        f"data {DATA_STRUCT}, is_gap_fill boolean, metadata map<string,string>"
    )

    def decode(batches):
        from google.protobuf.message import DecodeError

        cls = point_message_class()
        for pdf in batches:
            out = []
            for ident, raw in zip(pdf[id_col], pdf[payload]):
                m = cls()
                try:
                    m.ParseFromString(bytes(raw) if raw is not None else b"")
                    ok = raw is not None
                except (DecodeError, ValueError):
                    ok = False
                if not ok:
                    out.append((ident, False, None, None, None, None, None, None))
                    continue
                which = m.data.WhichOneof("data_point") if m.HasField("data") else None
                data = {name: None for name, _, _ in DATA_FIELDS}
                if which:
                    data[which] = getattr(m.data, which)
                ts = m.timestamp.seconds * 1000 + m.timestamp.nanos // 1_000_000 if m.HasField("timestamp") else None
                out.append((
                    ident, True,
                    m.key.major_key if m.HasField("key") else None,
                    m.key.minor_key_string if m.HasField("key") else None,
                    ts, data, m.is_a_gap_fill_message, dict(m.metadata),
                ))
            yield pd.DataFrame(out, columns=[id_col, "ok", "major_key", "minor_key", "ts_ms", "data",
                                             "is_gap_fill", "metadata"])

    decoded = messages.select(id_col, payload).mapInPandas(decode, schema)
    points = decoded.filter("ok").select(
        id_col, "major_key", "minor_key", F.timestamp_millis("ts_ms").alias("ts"), "data", "is_gap_fill", "metadata"
    )
    rejects = decoded.filter(~F.col("ok")).select(id_col).join(messages.select(id_col, payload), id_col)
    return points, rejects


def _ship_with_tasks() -> None:
    """Pickle this module's functions by value, so executors need no
    installed copy of this package to run the codec."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError):
        pass


_ship_with_tasks()
