"""Reading members of ZIP packages in place, by byte ranges.

A web archive package is a ZIP file whose archive members are stored without
compression, so any part of one can be read where it lies.  Only the directory
at the package's end is parsed; nothing is extracted.  Packages over 4 GB or
with more than 65,534 members keep their numbers in ZIP64 records.
"""

from __future__ import annotations

import io
import struct
import zlib
from dataclasses import dataclass

from pyarrow import fs

STORED, DEFLATED = 0, 8
_END, _END_SIZE = b"PK\x05\x06", 22
_LOCATOR, _LOCATOR_SIZE = b"PK\x06\x07", 20
_END64, _ENTRY, _LOCAL = b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


class NotAPackage(ValueError):
    """The file is no ZIP package, or it is damaged."""


@dataclass
class Member:
    """A member of a package: its name, its compression method, its size as stored, and where its local header begins."""

    name: str
    method: int
    size: int
    header: int


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _wide(extra: bytes, wanted: list[bool]) -> list[int]:
    """The 64-bit values for the ``wanted`` fields of a directory entry, from its ZIP64 extra field; others are 0."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{min(size // 8, sum(wanted))}Q", extra, at + 4))
            try:
                return [next(values) if yes else 0 for yes in wanted]
            except StopIteration:
                break
        at += 4 + size
    raise NotAPackage("a directory entry lacks its ZIP64 sizes")


class Package:
    """An open ZIP package."""

    def __init__(self, path: str) -> None:
        system, inner = file_system(path)
        self.path, self.file = path, system.open_input_file(inner)
        self.members = {m.name: m for m in self._directory()}

    def __enter__(self) -> Package:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def _at(self, offset: int, size: int) -> bytes:
        data = self.file.read_at(size, offset)
        if len(data) < size:
            raise NotAPackage(f"{self.path} ends too early")
        return data

    def _directory(self) -> list[Member]:
        total = self.file.size()
        tail = self._at(max(0, total - _END_SIZE - _FULL16), min(total, _END_SIZE + _FULL16))
        at = len(tail)
        while True:  # a comment may follow the end record, and may look like one
            at = tail.rfind(_END, 0, at)
            if at < 0:
                raise NotAPackage(f"{self.path} has no ZIP directory")
            if at + _END_SIZE <= len(tail) and at + _END_SIZE + struct.unpack_from("<H", tail, at + 20)[0] == len(tail):
                break
        count, size, offset = struct.unpack_from("<HII", tail, at + 10)
        end = total - len(tail) + at
        if end >= _LOCATOR_SIZE and (locator := self._at(end - _LOCATOR_SIZE, _LOCATOR_SIZE)).startswith(_LOCATOR):
            wide = self._at(struct.unpack_from("<Q", locator, 8)[0], 56)
            if not wide.startswith(_END64):
                raise NotAPackage(f"{self.path} has a damaged ZIP64 directory")
            count, size, offset = struct.unpack_from("<QQQ", wide, 32)
        data, at, found = self._at(offset, size), 0, []
        for _ in range(count):
            if data[at : at + 4] != _ENTRY:
                raise NotAPackage(f"{self.path} has a damaged directory")
            flags, method = struct.unpack_from("<HH", data, at + 8)
            packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", data, at + 20)
            header = struct.unpack_from("<I", data, at + 42)[0]
            label = data[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
            full = [plain == _FULL32, packed == _FULL32, header == _FULL32]
            if any(full):
                _, packed64, header64 = _wide(data[at + 46 + name : at + 46 + name + extra], full)
                packed, header = packed64 if full[1] else packed, header64 if full[2] else header
            found.append(Member(label, method, packed, header))
            at += 46 + name + extra + comment
        return found

    def begin(self, member: Member) -> int:
        """Where a member's data begins in the package."""
        header = self._at(member.header, 30)
        if not header.startswith(_LOCAL):
            raise NotAPackage(f"{self.path} has no member where its directory says")
        return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))

    def read(self, member: Member) -> bytes:
        """A whole member, for small ones such as indexes."""
        data = self._at(self.begin(member), member.size)
        if member.method == STORED:
            return data
        if member.method == DEFLATED:
            return zlib.decompress(data, -15)
        raise NotAPackage(f"{self.path} compresses {member.name} in an unknown way")


class Section(io.RawIOBase):
    """Bytes ``begin`` to ``end`` of an open file, read in order."""

    def __init__(self, file, begin: int, end: int) -> None:
        self.file, self.at, self.end = file, begin, end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at)
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)
