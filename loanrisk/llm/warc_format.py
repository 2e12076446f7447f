"""Serialize and parse records in the WARC 1.1 format (ISO 28500)."""

from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

_WARC_VERSION = b"WARC/1.1"


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as one ``name: value`` pair per line."""
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record from its header fields and content block."""
    header = format_fields({**fields, "Content-Length": len(block)})
    return b"\r\n".join((_WARC_VERSION, header, block)) + BLANK_LINE


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a file streamed in chunks.

    Field names are lowercased, and the values of a repeated field are joined by spaces. Records
    are delimited only by Content-Length, so a block may hold arbitrary bytes. Raises ``ValueError``
    if the file is corrupt or truncated.
    """
    buffer = bytearray()
    fields = None
    start = 0
    end = 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= end:
            if fields is not None:
                if buffer[end - len(BLANK_LINE) : end] != BLANK_LINE:
                    raise ValueError("a record is not as long as its header says")
                yield fields, bytes(buffer[start : end - len(BLANK_LINE)])
                del buffer[:end]
                fields, end = None, 0
            while buffer.startswith(b"\r\n"):
                del buffer[:2]
            if (header_size := buffer.find(BLANK_LINE)) < 0:
                break
            fields = _parse_header(buffer[:header_size])
            start = header_size + len(BLANK_LINE)
            end = start + int(fields["content-length"]) + len(BLANK_LINE)
    if buffer:
        raise ValueError("the last record is cut off")


def _parse_header(header: bytearray) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    if not (
        version.startswith("WARC/") and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no record header starts at {version[:40]!r}")
    return fields
