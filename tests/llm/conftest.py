"""Fixtures for the text operators."""

import os
import pickle
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from tillhouse.llm.queries import load_standard_codec


@pytest.fixture(scope="session")
def codec():
    return load_standard_codec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="package", autouse=True)
def tasks_load_without_the_package():
    """On teardown, check that all task closures unpickle when ``tillhouse`` is not importable."""
    payloads = set()
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, obj):
        pickled = original_dumps(serializer, obj)
        # Large closures are pickled twice: directly, then as a Broadcast only Spark can load.
        if not isinstance(obj, Broadcast):
            payloads.add(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
        yield
    unpickle_script = """import pickle, sys
sys.modules["tillhouse"] = None
for pickled in pickle.load(sys.stdin.buffer):
    pickle.loads(pickled)"""
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(payloads),
        check=True,
    )
