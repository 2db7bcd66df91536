"""Write records to CSV outputs, each with its own header and a name derived from its input file."""

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.sources.output import BYTE_ORDER_MARK, RECORDS_PER_CSV_FILE

# File names are limited to 255 bytes; leave room for the ID prefix and the extension.
_MAX_STEM_BYTES = 200
# Characters that Spark escapes in partition directory names.
_UNSAFE_CHARS_PATTERN = r"""[\p{Cntrl}"#%'*/:=?\\\[\]^{]"""
_FOLDER_COLUMN = "file"


def output_name(file_id: str, file_name: str) -> str:
    """Return SQL for ``<file_id>-<stem>.csv``, where the stem is the sanitized ``file_name`` without its extension."""
    stem = rf"regexp_replace(coalesce({file_name}, ''), r'(?<=.)\.[^./]*\z', '')"
    sanitized_stem = f"regexp_replace({stem}, {sql.text(_UNSAFE_CHARS_PATTERN)}, '_')"
    truncated_stem = f"make_valid_utf8(string(substring(binary({sanitized_stem}), 1, {_MAX_STEM_BYTES})))"
    return f"concat({file_id}, '-', {truncated_stem}, '.csv')"


def output_folder(name: str) -> str:
    """Return SQL for the partition directory that ``write_records`` uses for a given ``output_name``."""
    return f"concat('{_FOLDER_COLUMN}=', {name})"


def _line(cells: str) -> str:
    field_expr = r"""if(cell RLIKE '[",\r\n]', concat('"', replace(cell, '"', '""'), '"'), coalesce(cell, ''))"""
    # Quote a record consisting of a single empty cell, since readers skip blank lines.
    return f"""if({cells} <=> array(''), '""', array_join(transform({cells}, cell -> {field_expr}), ','))"""


def write_records(
    records_df: DataFrame,
    path: str,
    num_tasks: int,
    max_records_per_output: int,
    records_per_part: int = RECORDS_PER_CSV_FILE,
    byte_order_mark: bool = False,
) -> None:
    """Write rows ``(name, record_no, header, cells)``, in order, to each name's ``output_folder`` in a new ``path``.

    Outputs are named by the partitioned write, so no listing or renaming is needed afterwards. They are
    hash-partitioned across ``num_tasks`` tasks, and none may exceed ``max_records_per_output`` records. An output
    larger than ``records_per_part`` is split across consecutive tasks, so its part files sort in order by name.
    Each part file includes the header.
    """
    task_expr = (
        f"int(pmod(hash(name), {num_tasks}) + record_no DIV {records_per_part}) AS task"
    )
    partitioned_df = records_df.selectExpr("*", task_expr).repartitionById(
        num_tasks + max_records_per_output // records_per_part, "task"
    )
    is_first_row = "row_number() OVER (PARTITION BY name, task ORDER BY record_no) = 1"
    header_expr = rf"concat({sql.text(BYTE_ORDER_MARK * byte_order_mark)}, {_line('header')}, '\n')"
    line_expr = f"concat(if({is_first_row}, {header_expr}, ''), {_line('cells')})"
    lines_df = partitioned_df.selectExpr(
        f"name AS {_FOLDER_COLUMN}", "record_no", f"{line_expr} AS line"
    )
    sorted_df = lines_df.sortWithinPartitions(_FOLDER_COLUMN, "record_no").drop(
        "record_no"
    )
    sorted_df.write.partitionBy(_FOLDER_COLUMN).text(path)
