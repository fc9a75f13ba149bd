"""Export runs in the two formats the loader supports, with counters for validation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.json_values import is_single_json_value
from playtally.operators.log import get_run_end_dates
from playtally.operators.runs import compute_run_counters
from playtally.schema import (
    ENVELOPE_FIELDS,
    FLAT_EVENT_SCHEMA,
    JSON_FIELDS,
    NESTED_BLOCKS,
    NESTED_EVENT_SCHEMA,
)
from playtally.session import (
    checkpoint_to_shared_folder,
    run_concurrently,
    repartition_small_scan,
)
from playtally.sources.flatten import flatten_lines, flatten_rows
from playtally.sources.folder import Folder
from playtally.sources.inbox import GZIPPED_LINES, LINE_END, read_lines

FORMATS = ("jsonl", "parquet")

# Gzip is not splittable, so keep part files small to distribute reads evenly across tasks.
LINES_PER_PART = 100_000

_PARTITIONS = ["run_id", "file"]
_COUNTED_MEMBERS = (*ENVELOPE_FIELDS, "event_properties")
_METADATA_SCHEMA = "last_event_date date, counters array<struct<stat: string, item: string, total: bigint>>"
_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def _serialize_json_member(name: str) -> Column:
    """Serialize a JSON column as a single-line object member. Invalid JSON is encoded as a JSON string."""
    text = F.col(name)
    single_line = F.when(
        text.contains(LINE_END), F.replace(text, F.lit(LINE_END), F.lit(" "))
    ).otherwise(text)
    value = F.when(is_single_json_value(text), single_line)
    return F.concat(
        F.lit(f',"{name}":'), value.otherwise(F.to_json(text.cast("variant")))
    )


def serialize_nested_event() -> Column:
    """Serialize a stored event as one line of nested JSON."""
    structs = [
        F.struct(*fields).alias(block) for block, fields in NESTED_BLOCKS.items()
    ]
    base_json = F.to_json(F.struct(*ENVELOPE_FIELDS, *structs), _ISO_TIMESTAMP_OPTIONS)
    # Concatenate the JSON columns as raw text, since parsing them would reformat their numbers.
    json_prefix = F.concat(F.rtrim(base_json, F.lit("}")), F.lit("}"))
    return F.concat(json_prefix, *map(_serialize_json_member, JSON_FIELDS), F.lit("}"))


class RunExport:
    """An export with one directory per run, containing its events in one or both formats and its metadata.

    Each output is a directory of part files, named like a file, that the loader can read directly.
    """

    def __init__(self, folder: Folder, formats: Sequence[str] = FORMATS):
        self.folder = folder
        self.formats = formats

    @classmethod
    def write(
        cls,
        events: DataFrame,
        parent: Folder,
        formats: Sequence[str] = FORMATS,
        gzip: bool = True,
    ) -> "RunExport":
        """Export every run in ``events`` to a new directory under ``parent``."""
        export = cls(parent.new_child("export-").create(), formats)
        writers = {
            "jsonl": partial(export._write_jsonl, gzip=gzip),
            "parquet": export._write_parquet,
        }
        selected_writers = [
            *[writers[name] for name in formats],
            export._write_metadata,
        ]
        run_concurrently(
            parent.spark, [partial(writer, events) for writer in selected_writers]
        )
        return export

    def read(
        self, name: str, members: Sequence[str] = tuple(NESTED_EVENT_SCHEMA.names)
    ) -> DataFrame:
        """Read the events in format ``name`` as the loader would, parsing at least the given JSON ``members``."""
        if name == "parquet":
            return flatten_rows(self._load("parquet", FLAT_EVENT_SCHEMA.toDDL()))
        parsed_df = flatten_lines(
            read_lines(self.folder, _PARTITIONS, "*.txt*"), members=members
        )
        return parsed_df.filter("NOT quarantined").drop("line_text", "quarantined")

    def read_metadata(self) -> DataFrame:
        """Read each run's last event date and counters as recorded at export time."""
        return self._load("json", _METADATA_SCHEMA)

    def verified_counters(self) -> DataFrame:
        """Recompute the counters from each exported format. Raises if any differs from the metadata."""
        counters = [
            compute_run_counters(self.read(name, _COUNTED_MEMBERS)).withColumn(
                "format", F.lit(name)
            )
            for name in self.formats
        ]
        actual_df = checkpoint_to_shared_folder(reduce(DataFrame.unionByName, counters))
        expected_df = self.read_metadata().select("run_id", F.inline("counters"))
        match_counts = (
            actual_df.drop("format")
            .unionByName(expected_df)
            .groupBy(*expected_df.columns)
            .count()
        )
        mismatch = match_counts.filter(F.col("count") != len(self.formats) + 1).first()
        if mismatch:
            raise ValueError(
                f"The export in {self.folder.path} contradicts its metadata: {mismatch}"
            )
        return actual_df.select("run_id", "format", "stat", "item", "total")

    def _write_jsonl(self, events: DataFrame, gzip: bool) -> None:
        lines = repartition_small_scan(events).select(
            "run_id", serialize_nested_event().alias("value")
        )
        file_name, options = (
            ("events.jsonl.gz", GZIPPED_LINES) if gzip else ("events.jsonl", {})
        )
        self._save(
            lines,
            file_name,
            format="text",
            maxRecordsPerFile=str(LINES_PER_PART),
            **options,
        )

    def _write_parquet(self, events: DataFrame) -> None:
        flat_df = events.withColumn("cohort_date", F.col("cohort_date").cast("string"))
        rows = flat_df.selectExpr("run_id", *FLAT_EVENT_SCHEMA.names)
        self._save(rows, "events.parquet", format="parquet", compression="snappy")

    def _write_metadata(self, events: DataFrame) -> None:
        counters = F.sort_array(
            F.collect_list(F.struct("stat", "item", "total"))
        ).alias("counters")
        last_dates = get_run_end_dates(events).toDF("run_id", "last_event_date")
        rows = last_dates.join(
            compute_run_counters(events).groupBy("run_id").agg(counters), "run_id"
        )
        self._save(rows, "metadata.json", format="json")

    def _save(self, rows: DataFrame, file_name: str, **options: str) -> None:
        # The directory is new. Dynamic overwrite is used only so that jobs can write to it concurrently.
        rows.withColumn("file", F.lit(file_name)).write.save(
            self.folder.path,
            mode="overwrite",
            partitionBy=_PARTITIONS,
            partitionOverwriteMode="dynamic",
            **options,
        )

    def _load(self, file_format: str, schema_ddl: str) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{schema_ddl}, run_id string, file string"
        )
        df = reader.load(
            self.folder.path, file_format, pathGlobFilter=f"*.{file_format}"
        )
        return df.fillna("", "run_id").drop("file")
