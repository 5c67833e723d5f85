"""Byte-level reference encoder and decoder for PLINK 2 genotype files, independent of the library's code."""

import io
import re
import struct

import numpy as np

BLOCK_SIZE = 65_536


def packed(values, bit_width):
    number = sum(int(value) << bit_width * i for i, value in enumerate(values))
    return number.to_bytes(-(-len(values) * bit_width // 8), "little")


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_difflist(base_codes, codes):
    samples = np.flatnonzero(base_codes != codes).tolist()
    groups = [samples[start : start + 64] for start in range(0, len(samples), 64)]
    deltas = [
        b"".join(encode_varint(int(delta)) for delta in np.diff(group))
        for group in groups
    ]
    group_starts = b"".join(
        group[0].to_bytes(-(-len(codes).bit_length() // 8), "little")
        for group in groups
    )
    sizes = bytes(len(group_deltas) - 63 for group_deltas in deltas[:-1])
    return (
        encode_varint(len(samples))
        + group_starts
        + sizes
        + packed(codes[samples], 2)
        + b"".join(deltas)
    )


def encode(codes, record_types=None, flags=0):
    """Encode a variant-by-sample matrix as a PGEN file: fixed-width, or compressed if record types are given."""
    has_nonref_flags = flags >= 0xC0
    header = b"\x6c\x1b" + struct.pack(
        "<BIIB", 2 if record_types is None else 16, *codes.shape, flags
    )
    if record_types is None:
        return (
            header
            + has_nonref_flags * packed([1] * len(codes), 1)
            + b"".join(packed(row, 2) for row in codes)
        )
    records, ld_base = [], None
    for record_type, row in zip(record_types, codes, strict=True):
        if record_type == 0:
            records.append(packed(row, 2))
        elif record_type == 1:
            records.append(
                bytes([4 * 1 + 2])
                + packed(row == 3, 1)
                + encode_difflist(1 + 2 * (row == 3), row)
            )
        else:
            base_codes = ld_base if record_type < 4 else record_type - 4
            records.append(
                encode_difflist(
                    base_codes, np.array([2, 1, 0, 3])[row] if record_type == 3 else row
                )
            )
        ld_base = ld_base if record_type in (2, 3) else row
    block_starts = range(0, len(records), BLOCK_SIZE)
    index = b""
    for block in (slice(start, start + BLOCK_SIZE) for start in block_starts):
        index += (
            bytes(record_types[block]) if flags & 4 else packed(record_types[block], 4)
        )
        index += b"".join(
            len(record).to_bytes((flags & 3) + 1, "little") for record in records[block]
        )
        index += has_nonref_flags * bytes(-(-len(record_types[block]) // 8))
    data_offset = len(header) + 8 * len(block_starts) + len(index)
    offsets = b"".join(
        struct.pack("<Q", data_offset + sum(map(len, records[:start])))
        for start in block_starts
    )
    return header + offsets + index + b"".join(records)


def parse_data_lines(content):
    lines = (
        re.findall(r"[^ \t]+", line)
        for line in content.decode().split("\n")
        if not line.startswith("#")
    )
    return [fields for fields in lines if fields]


def parse_header(content):
    """Return (mode, n_variants, n_samples, flags), or None if the header is invalid or unsupported."""
    if len(content) >= 12 and content[:2] == b"\x6c\x1b":
        mode, n_variants, n_samples, flags = struct.unpack("<BIIB", content[2:12])
        if (mode == 2 and flags & 63 == 0) or (mode == 16 and flags & 56 == 0):
            return mode, n_variants, n_samples, flags
    return None


def read_packed(stream, count, bit_width):
    data = np.frombuffer(
        stream.read(size := -(-count * bit_width // 8)).ljust(size, b"\xff"), np.uint8
    )
    return np.unpackbits(data, bitorder="little")[: count * bit_width].reshape(
        count, bit_width
    ) @ 2 ** np.arange(bit_width)


def read_varint(stream):
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + 128 * read_varint(stream)


def parse_records(content):
    """Return the type and bytes of each record, or None if the file length does not match the header."""
    (mode, n_variants, n_samples, flags), stream = parse_header(content), io.BytesIO(
        content[12:]
    )
    record_types, lengths = [], []
    if mode == 2:
        record_types, lengths = [0] * n_variants, [-(-n_samples // 4)] * n_variants
        read_packed(stream, n_variants * (flags >= 0xC0), 1)
    else:
        stream.read(8 * -(-n_variants // BLOCK_SIZE))
        for count in (
            min(BLOCK_SIZE, n_variants - start)
            for start in range(0, n_variants, BLOCK_SIZE)
        ):
            record_types += list(read_packed(stream, count, 8 if flags & 4 else 4))
            lengths += list(read_packed(stream, count, 8 * ((flags & 3) + 1)))
            read_packed(stream, count * (flags >= 0xC0), 1)
    if 12 + stream.tell() + sum(lengths) != len(content):
        return None
    return [
        (record_type, stream.read(length))
        for record_type, length in zip(record_types, lengths, strict=True)
    ]


def decode(content):
    n_samples = parse_header(content)[2]
    ld_base = None
    for record_type, stream in (
        (record_type, io.BytesIO(record))
        for record_type, record in parse_records(content)
    ):
        if record_type == 0:
            codes = read_packed(stream, n_samples, 2)
        elif record_type == 1:
            low_code, code_delta = divmod(stream.read(1)[0], 4)
            codes = low_code + code_delta * read_packed(stream, n_samples, 1)
        else:
            codes = (
                ld_base.copy()
                if record_type < 4
                else np.full(n_samples, record_type - 4)
            )
        if record_type and (n_diffs := read_varint(stream)):
            group_starts = read_packed(
                stream, -(-n_diffs // 64), 8 * -(-n_samples.bit_length() // 8)
            )
            stream.read(len(group_starts) - 1)
            sample = None
            for i, code in enumerate(read_packed(stream, n_diffs, 2)):
                sample = (
                    sample + read_varint(stream) if i % 64 else group_starts[i // 64]
                )
                codes[sample] = code
        ld_base = ld_base if record_type in (2, 3) else codes
        yield np.array([2, 1, 0, 3])[codes] if record_type == 3 else codes
