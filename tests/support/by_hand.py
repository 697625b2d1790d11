"""Pure-Python reference implementations of the file jobs, sharing no logic with the library."""

import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from decimal import Decimal

from labourscope.schemas import DATASETS
from tests.support.published import (
    DISPLAY_HEADERS,
    EXACT_ROLES,
    MISSING_TOKENS,
    MONTH_NAMES,
    ROLE_HEADERS,
)

COLUMN_TYPES = {
    d.folder: {f.name: f.dataType.simpleString() for f in d.schema} for d in DATASETS
}
TYPE_RANGES = {
    "int": range(-(2**31), 2**31),
    "bigint": range(-(2**63), 2**63),
    "decimal(38,0)": range(1 - 10**38, 10**38),
}


def group_rows(rows, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def split_csv(text: str, separator: str) -> tuple[list[list[str]], bool]:
    """Return the parsed records and whether the text ends inside a quoted field."""
    records = []
    record = []
    cell = ""
    state = "start"
    pos = 0
    while pos < len(text):
        char = text[pos]
        if state == "quoted":
            if text.startswith('""', pos):
                cell, pos = cell + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                cell += char
        elif char == "\n" or text.startswith("\r\n", pos):
            if record or state != "start":
                records.append([*record, cell])
            record, cell, state = [], "", "start"
        elif char == separator:
            record.append(cell)
            cell, state = "", "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            cell, state = cell + char, "plain"
        pos += 1
    if record or state != "start":
        records.append([*record, cell])
    return records, state == "quoted"


def read_csv(content: bytes, separator: str, encoding: str = "utf-8-sig"):
    """Parse CSV bytes and return the status, header and data records."""
    try:
        records, has_unclosed_quote = split_csv(content.decode(encoding), separator)
    except UnicodeDecodeError:
        return "bad_encoding", [], []
    if not records:
        return "empty", [], []
    if has_unclosed_quote or any(len(record) > len(records[0]) for record in records):
        return "malformed", records[0], []
    return "ok", records[0], records[1:]


def get_cell(header: list[str], record: list[str], column: str | None) -> str | None:
    index = header.index(column) if column in header else len(record)
    return (
        record[index]
        if index < len(record) and record[index] not in MISSING_TOKENS
        else None
    )


def number(text: str | None) -> float | None:
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return (
        value
        if math.isfinite(value) and "_" not in text and text.strip().isascii()
        else None
    )


def city(text: str | None) -> str | None:
    return text.strip().zfill(6) if text and text.strip() else None


def parse_numeric_cell(text: str | None, data_type: str) -> tuple[str, object]:
    """Return the parse outcome and value of a numeric cell."""
    if text is None or not text.strip():
        return "missing", None
    if data_type == "double":
        value = number(text.replace(" ", "").replace(",", "."))
        return "unparsed" if value is None else "parsed", value
    digits = text.strip().removeprefix("-")
    if not (digits.isascii() and digits.isdigit()):
        return "unparsed", None
    if int(text) not in TYPE_RANGES[data_type]:
        return "overflowed", None
    return "parsed", (
        Decimal(int(text)) if data_type.startswith("decimal") else int(text)
    )


def waiting(files: dict[str, bytes], *datasets: str):
    """Yield the path, dataset, status, normalised header and records of each loader input file."""
    for path, content in sorted(files.items()):
        dataset, _, name = path.partition("/")
        if (
            dataset in (datasets or COLUMN_TYPES)
            and "/" not in name
            and name.endswith(".csv")
        ):
            status, header, records = read_csv(content, ";")
            yield path, dataset, status, [
                name.strip().lower() for name in header
            ], records


def _cast_row(dataset: str, header: list[str], record: list[str]) -> dict:
    row, overflows = {}, []
    for name, data_type in COLUMN_TYPES[dataset].items():
        text = get_cell(header, record, name)
        if dataset == "diccionario":
            row[name] = text
        elif name == "ciudad":
            row[name] = city(text)
        elif data_type == "string":
            row[name] = (
                (text if dataset == "persona" else text.strip())
                if text and text.strip()
                else None
            )
        else:
            outcome, row[name] = parse_numeric_cell(text, data_type)
            overflows += [name] * (outcome == "overflowed")
    if dataset == "persona":
        checks = {
            "area": re.fullmatch("[0-9]+", row["area"] or "")
            and int(row["area"]) <= 255,
            "ciudad": row["ciudad"],
            "periodo": re.match("[0-9]{6}", row["periodo"] or ""),
        }
    else:
        checks = {"periodo": row["periodo"]} if dataset == "vivienda" else row
    failed = sorted(name for name, is_valid in checks.items() if not is_valid)
    return {
        **row,
        "bad_columns": ",".join(failed),
        "overflow_columns": ",".join(sorted(overflows)),
    }


def load(
    files: dict[str, bytes], *datasets: str
) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the accepted rows, rejected rows and per-file load ledger."""
    accepted, rejects, ledger = [], [], []
    for path, dataset, status, header, records in waiting(files, *datasets):
        prior_reject_count = len(rejects)
        for row_no, record in enumerate(records, 1):
            row = _cast_row(dataset, header, record)
            reasons = {
                name: row.pop(name) for name in ("bad_columns", "overflow_columns")
            }
            if any(reasons.values()):
                rejects.append(
                    {"path": path, "row_no": row_no, "dataset": dataset, **reasons}
                )
            else:
                accepted.append({"path": path, "row_no": row_no, **row})
        reject_count = len(rejects) - prior_reject_count
        outcome = (
            "failed" if status != "ok" else "partial" if reject_count else "loaded"
        )
        counts = {
            "rows_read": len(records),
            "accepted": len(records) - reject_count,
            "rejected": reject_count,
        }
        ledger.append({"path": path, "dataset": dataset, "outcome": outcome, **counts})
    return accepted, rejects, ledger


def extract_zip_members(content: bytes, member_path: tuple[str, ...] = ()):
    """Recursively yield each member's nested path and content, with None for corrupt content."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        yield member_path, None
        return
    for name, info in {
        info.filename: info for info in archive.infolist() if not info.is_dir()
    }.items():
        try:
            member = archive.read(info)
        except Exception:
            member = None
        if member is not None and name.lower().endswith(".zip"):
            yield from extract_zip_members(member, (*member_path, name))
        else:
            yield (*member_path, name), member


def list_release_files(release: dict[str, bytes]):
    for path, content in release.items():
        if path.count("/") >= 2 and path.endswith((".csv", ".zip")):
            is_csv = path.endswith(".csv")
            for member_path, data in (
                [((), content)] if is_csv else extract_zip_members(content)
            ):
                yield {
                    "path": path,
                    "folder": tuple(path.split("/")[:2]),
                    "member": None if is_csv else "!".join(member_path),
                    "name": (path, *member_path)[-1].split("/")[-1],
                    "depth": len(member_path),
                    "status": "invalid" if data is None else "file",
                    "size": None if data is None else len(data),
                    "sha256": (
                        None if data is None else hashlib.sha256(data).hexdigest()
                    ),
                    "data": data,
                }


def list_release_csvs(release: dict[str, bytes]) -> list[dict]:
    return [
        f
        for f in list_release_files(release)
        if f["status"] == "file" and f["name"].endswith(".csv")
    ]


def get_staging_candidates(
    release: dict[str, bytes], existing_paths=()
) -> dict[str, list[dict]]:
    """Map each new inbox path to its candidate source files, highest priority first."""
    candidates_by_target = defaultdict(list)
    for file in list_release_csvs(release):
        (year, period), name = file["folder"], file["name"].lower()
        if not re.fullmatch("[0-9]{4}", year):
            is_person = False
        elif int(year) < 2020:
            is_person = ("persona" if year == "2019" else "personas") in name
        else:
            is_person = (
                name.count("persona") > name.count("personas") and "tics" not in name
            )
        is_dwelling = "viv" in name and "bdd" not in name and "tics" not in name
        for dataset in ["persona"] * is_person + ["vivienda"] * is_dwelling:
            candidates_by_target[
                f"{dataset}/{year}_{period.replace(' ', '_')}_{file['name']}"
            ].append(file)
    return {
        target: sorted(
            candidates, key=lambda f: (f["member"] is not None, f["path"], f["member"])
        )
        for target, candidates in candidates_by_target.items()
        if target not in existing_paths
    }


def sniff(content: bytes) -> tuple[str | None, int | None]:
    lines = [line for line in re.split("\r?\n", content.decode("latin-1")) if line][:3]
    for separator in ",;":
        counts = {"".join(line.split('"')[::2]).count(separator) for line in lines}
        if len(counts) == 1 and 0 not in counts:
            return separator, counts.pop() + 1
    return None, None


def read_archive_files(files: dict[str, bytes]):
    """Parse each person file that has a valid month in its name and a detectable separator."""
    for path, content in files.items():
        stem = path.split("/")[-1][:-4]
        date_match = re.search(r"(\d{4})\D?(\d\d)", stem, re.ASCII)
        separator, _ = sniff(content)
        is_person_file = (
            path.startswith("persona/")
            and path.endswith(".csv")
            and "persona" in stem.lower()
        )
        if not (
            is_person_file
            and date_match
            and 1 <= int(date_match[2]) <= 12
            and separator
        ):
            continue
        status, header, records = read_csv(content, separator, "latin-1")
        header = [name.strip().lower() for name in header]
        roles = {}
        for role, aliases in ROLE_HEADERS.items():
            exact = [name for name in aliases.split() if name in header]
            prefix_matches = [
                h for name in aliases.split() for h in header if h.startswith(name)
            ]
            roles[role] = [
                *exact,
                *([] if role in EXACT_ROLES else prefix_matches),
                None,
            ][0]
        mapped_roles = {role for role, name in roles.items() if name}
        has_required_columns = mapped_roles >= {
            "age",
            "sex",
            "status",
            "weight",
            "income",
        } and ("sector" in mapped_roles or mapped_roles >= {"size", "registry", "job"})
        key = {
            "path": path,
            "anio": int(date_match[1]),
            "periodo": int(date_match[2]),
            "mes": MONTH_NAMES[int(date_match[2]) - 1],
        }
        yield key, roles, has_required_columns, status, header, records


def harmonize_row(roles: dict, header: list[str], record: list[str]) -> dict:
    raw = {role: get_cell(header, record, name) for role, name in roles.items()}
    parsed = {role: number(cell) for role, cell in raw.items()}
    income = number((raw["income"] or "").replace(",", "."))
    weight_match = re.search("[0-9.]+", (raw["weight"] or "").replace(",", "."))
    if roles["sector"]:
        sector = 4 if parsed["sector"] is None else int(parsed["sector"])
    elif parsed["size"] in (1, 2):
        sector = 1 if parsed["size"] == 2 or parsed["registry"] == 1 else 2
    else:
        sector = 3 if parsed["job"] == 10 else 4
    not_attending = (raw["attendance"] or "").lower() in ("no", "0", "n", "ninguno")
    return {
        role: parsed[role] for role in ("age", "sex", "status", "hours", "industry")
    } | {
        "weight": number(weight_match and weight_match[0]),
        "income": income if income is not None and 0 < income < 999999 else None,
        "sector": float(sector),
        "not_studying": parsed["attendance"] == 2 or not_attending,
        "city": city(raw["city"]),
    }


def harmonize_files(files: dict[str, bytes]):
    """Yield the key, roles and cleaned rows of each readable file with the required columns."""
    for key, roles, has_required_columns, status, header, records in read_archive_files(
        files
    ):
        if has_required_columns and status == "ok":
            yield key, roles, [
                harmonize_row(roles, header, record) for record in records
            ]


def compute_report_measures(rows: list[dict], roles: dict) -> dict:
    rows = [
        {name: math.nan if value is None else value for name, value in row.items()}
        for row in rows
    ]

    def filter_between(group, column, low, high=None):
        return [
            row
            for row in group
            if low <= row[column] <= (low if high is None else high)
        ]

    def filter_in(group, column, *values):
        return [row for row in group if row[column] in values]

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator > 0 else math.nan

    def sum_weights(group):
        return sum(row["weight"] for row in group if row["weight"] >= 0)

    def weighted_pct(subset, population):
        return safe_divide(100 * sum_weights(subset), sum_weights(population))

    def gender_gap(statistic, group):
        men, women = (statistic(filter_in(group, "sex", sex)) for sex in (1, 2))
        return safe_divide(100 * (men - women), men)

    working_age = [row for row in rows if row["age"] >= 15 and row["weight"] > 0]
    labour_force = filter_between(working_age, "status", 1, 8)
    employed = filter_between(working_age, "status", 1, 6)
    youths = filter_between(rows, "age", 15, 24)
    youth_labour_force = filter_between(labour_force, "age", 18, 29)
    children = filter_between(rows, "age", 5, 14)
    measures = {
        "tpg": weighted_pct(labour_force, working_age),
        "tpb": weighted_pct(labour_force, rows),
        "td": weighted_pct(filter_in(labour_force, "status", 7, 8), labour_force),
        "empleo_total": weighted_pct(employed, labour_force),
        "formal": weighted_pct(filter_in(employed, "sector", 1), employed),
        "informal": weighted_pct(filter_in(employed, "sector", 2), employed),
        "adecuado": weighted_pct(filter_in(labour_force, "status", 1), labour_force),
        "subempleo": weighted_pct(
            filter_in(labour_force, "status", 2, 3), labour_force
        ),
        "no_remunerado": weighted_pct(
            filter_in(labour_force, "status", 5), labour_force
        ),
        "otro_no_pleno": weighted_pct(
            filter_in(labour_force, "status", 4), labour_force
        ),
        "brecha_adecuado_hm": gender_gap(
            lambda g: safe_divide(
                sum_weights(filter_in(g, "status", 1)), sum_weights(g)
            ),
            labour_force,
        ),
        "brecha_salarial_hm": gender_gap(
            lambda g: safe_divide(
                sum(row["weight"] * row["income"] for row in g), sum_weights(g)
            ),
            [row for row in employed if row["income"] > 0],
        ),
        "nini": weighted_pct(
            filter_in(filter_in(youths, "not_studying", True), "status", 7, 8, 9),
            youths,
        ),
        "desempleo_juvenil": weighted_pct(
            filter_in(youth_labour_force, "status", 7, 8), youth_labour_force
        ),
        "trabajo_infantil": weighted_pct(
            [r for r in children if 1 <= r["status"] <= 6 or r["hours"] > 0], children
        ),
        "manufactura_empleo": weighted_pct(
            filter_in(employed, "industry", 3), employed
        ),
    }
    missing_input = {
        "nini": not roles["attendance"],
        "manufactura_empleo": not roles["industry"],
    }
    return {
        name: (
            None
            if math.isnan(value) or missing_input.get(name)
            else round(value * 100) / 100
        )
        for name, value in measures.items()
    }


def national_report(files: dict[str, bytes]) -> list[dict]:
    return [
        key | compute_report_measures(rows, roles)
        for key, roles, rows in harmonize_files(files)
    ]


def build_city_report(files: dict[str, bytes]) -> list[dict]:
    return [
        key | {"ciudad": code} | compute_report_measures(group, roles)
        for key, roles, rows in harmonize_files(files)
        for (code,), group in group_rows(rows, "city").items()
        if code is not None
    ]


def load_reports(files: dict[str, bytes], folder: str) -> list[dict]:
    headers = {
        name: display_name
        for name, display_name in DISPLAY_HEADERS.items()
        if folder == "ciudad" or name != "ciudad"
    }
    rows = []
    for path, content in files.items():
        _, header, records = read_csv(content, ",")
        if not path.startswith(f"{folder}/") or (
            folder == "nacional" and set(headers.values()) - set(header)
        ):
            continue
        for row_no, record in enumerate(records, 1):
            row = {"path": path, "row_no": row_no}
            for name, display_name in headers.items():
                text = get_cell(header, record, display_name)
                if name in ("anio", "periodo"):
                    row[name] = (
                        None
                        if "-" in (text or "")
                        else parse_numeric_cell(text, "int")[1]
                    )
                else:
                    row[name] = text if name in ("mes", "ciudad") else number(text)
            rows.append(row)
    return rows
