"""Extract the title, abstract, year and body text from tar.gz article packages."""

import gzip
import io
import re
import tarfile
import zlib
from html.entities import html5
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from zonelake.schemas import build_uniform_schema
from zonelake.sources.downloads import filter_by_url_suffix
from zonelake.sources.payloads import decode_column

PACKAGE_SUFFIX = ".tar.gz"
ARTICLE_SUFFIX = ".nxml"

# Placeholders for missing article fields.
NO_TITLE = "No Title"
NO_ABSTRACT = "No Abstract"
NO_DATE = "No Date"

_UNPACKED_FIELDS = build_uniform_schema("string", ["status", "member_name", "xml_text"])
_PARSED_FIELDS = build_uniform_schema(
    "string", ["title", "abstract", "year_text", "body_text"]
)


def unpack_packages(downloads: DataFrame) -> DataFrame:
    """Extract each package's article XML, with a `status`: ok, corrupt, no_member or bad_text."""
    packages = filter_by_url_suffix(downloads, PACKAGE_SUFFIX).select(
        "download_id", "payload"
    )
    return decode_column(packages, "payload", _unpack_package, _UNPACKED_FIELDS)


def parse_packages(downloads: DataFrame) -> DataFrame:
    """Parse each package's article, keeping those with well-formed XML and a non-empty title."""
    packages = filter_by_url_suffix(downloads, PACKAGE_SUFFIX).select(
        "download_id", "payload"
    )
    return decode_column(packages, "payload", _parse_package, _PARSED_FIELDS).filter(
        "title <> ''"
    )


class _StrictTarInfo(tarfile.TarInfo):
    """A TarInfo that raises on invalid headers, which by default silently end the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


def _unpack_package(payload: memoryview) -> tuple[str, str | None, str | None]:
    name = content = None
    try:
        with (
            gzip.open(io.BytesIO(payload)) as stream,
            tarfile.open(None, "r|", stream, tarinfo=_StrictTarInfo) as archive,
        ):
            for member in archive:
                if (
                    name is None
                    and member.isfile()
                    and member.name.endswith(ARTICLE_SUFFIX)
                ):
                    name = member.name.encode(errors="replace").decode()
                    content = archive.extractfile(member).read()
            # Read to EOF to verify the gzip checksum, which follows the last member.
            while stream.read(io.DEFAULT_BUFFER_SIZE):
                pass
    except (OSError, EOFError, ValueError, zlib.error, tarfile.TarError):
        return "corrupt", None, None
    if name is None:
        return "no_member", None, None
    try:
        return "ok", name, content.decode()
    except UnicodeDecodeError:
        return "bad_text", name, None


def _parse_package(payload: memoryview) -> tuple[str, str, str, str] | None:
    *_, xml_text = _unpack_package(payload)
    # External DTDs are never loaded, so resolve entities as HTML5 and drop unknown ones.
    parser = ElementTree.XMLParser()
    for name in re.findall(r"&([^\s#&;]+);", xml_text or ""):
        parser.entity[name] = html5.get(f"{name};", "")
    try:
        root = ElementTree.fromstring(xml_text or "", parser)
    except ElementTree.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]

    def find_metadata(path: str) -> ElementTree.Element | None:
        return (
            root.find(f"front/article-meta/{path}") if root.tag == "article" else None
        )

    abstract = find_metadata("abstract")
    date = find_metadata("pub-date")
    paragraphs = (
        [] if abstract is None else [_extract_text(p) for p in abstract.findall("p")]
    )
    return (
        _extract_text(find_metadata("title-group/article-title"), NO_TITLE),
        " ".join(paragraphs) if paragraphs else NO_ABSTRACT,
        _extract_text(None if date is None else date.find("year"), NO_DATE),
        _extract_text(root.find("body")),
    )


def _extract_text(element: ElementTree.Element | None, default: str = "") -> str:
    if element is None:
        return default
    return re.sub(r"[ \t\r\n]+", " ", "".join(element.itertext())).strip(" ")
