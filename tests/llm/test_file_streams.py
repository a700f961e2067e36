import hashlib
import random

import pyarrow as pa

from curbline.llm.file_streams import map_files
from curbline.session import scoped_settings
from tests.comparing import to_sorted_rows


def test_map_files_preserves_bytes_regardless_of_split_size(spark, tmp_path):
    def compute_digest(stream):
        yield pa.record_batch(
            {"digest": [hashlib.file_digest(stream, "sha256").hexdigest()]}
        )

    random_bytes = random.Random(0).randbytes(9_000_000)
    contents = [
        random_bytes,
        random_bytes + b"\r\n",
        b"\r\n",
        b"\r\r\n\n\r",
        b"\xff\x00a\r\n\r\nb",
        b"x",
        b"x",
    ]
    (tmp_path / "deep").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.gz").write_bytes(content)
        (tmp_path / "deep" / f"{index}.raw").write_bytes(content)
    (tmp_path / "notes.txt").write_text("not asked for")

    expected = sorted(
        (hashlib.sha256(content).hexdigest(),) for content in 2 * contents
    )
    for split_size in ("100k", "1g"):
        settings = {
            "maxPartitionBytes": split_size,
            "minPartitionNum": "1",
            "openCostInBytes": "1",
        }
        with scoped_settings(
            spark, {f"spark.sql.files.{key}": value for key, value in settings.items()}
        ):
            result = map_files(
                spark, str(tmp_path), [".gz", ".raw"], compute_digest, "digest string"
            )
            assert to_sorted_rows(result) == expected
