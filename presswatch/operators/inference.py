"""Language-model labelling of paragraphs.

Requests are built as JSON by Spark. The model is called from a
``mapInPandas`` stage, once per request, with a client the caller injects
(credentials come from the executor's environment, never from a column).
A failed call gives NULL and its error for that row only;
:func:`require_answers` stops a job whose calls all failed.

Answers go to a journal as they arrive, by the request's hash. A task that is tried
again and a job that is started again read it first, so no answer is paid for twice.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from presswatch import constants as K
from presswatch.session import ship_package


def chat_request(text_col: str = "article", prompt: str = K.DEFAULT_PROMPT, model: str = K.DEFAULT_MODEL,
                 temperature: float = K.DEFAULT_TEMPERATURE, presence_penalty: float = K.DEFAULT_PRESENCE_PENALTY) -> Column:
    """A chat request as JSON: system prompt first, then the text as the user message."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(prompt).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col(text_col).alias("content")),
    )
    return F.to_json(F.struct(
        F.lit(model).alias("model"),
        F.lit(float(temperature)).alias("temperature"),
        F.lit(float(presence_penalty)).alias("presence_penalty"),
        messages.alias("messages"),
    ))


def build_chat_requests(df: DataFrame, text_col: str = "article", prompt: str = K.DEFAULT_PROMPT,
                        model: str = K.DEFAULT_MODEL, temperature: float = K.DEFAULT_TEMPERATURE,
                        presence_penalty: float = K.DEFAULT_PRESENCE_PENALTY,
                        key: str = "id_paragraph") -> DataFrame:
    """``(key, request, request_id)``: a chat request per row. ``request_id`` is
    the SHA-256 of the request, equal for equal requests, so a retried task can
    be recognised by the model service."""
    request = chat_request(text_col, prompt, model, temperature, presence_penalty)
    return df.select(key, request.alias("request")).withColumn("request_id", F.sha2("request", 256))


Client = Callable[[str, str], str]


class Journal:
    """The answers that one task's calls got, in files of JSON lines below a shared
    folder. A file is visible once it is whole; ``calls`` answers go into each."""

    def __init__(self, folder: str, task: int, calls: int):
        import pyarrow.fs as pafs

        # Arrow knows Hadoop's s3a scheme as s3.
        self.fs, base = pafs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
        self.path, self.calls, self.waiting, self.answers = f"{base}/task={task}", calls, [], {}
        self.fs.create_dir(self.path, recursive=True)
        for file in self.fs.get_file_info(pafs.FileSelector(self.path)):
            if file.path.endswith(".json"):
                with self.fs.open_input_stream(file.path) as f:
                    self.answers |= {row["request_id"]: row["response"] for row in map(json.loads, f.read().splitlines())}

    def add(self, request_id: str, response: str) -> None:
        self.answers[request_id] = response
        self.waiting.append(json.dumps({"request_id": request_id, "response": response}))
        if len(self.waiting) >= self.calls:
            self.close()

    def close(self) -> None:
        if self.waiting:
            part = f"{self.path}/{uuid.uuid4().hex}"
            with self.fs.open_output_stream(f"{part}.part") as f:
                f.write("\n".join(self.waiting).encode())
            self.fs.move(f"{part}.part", f"{part}.json")
            self.waiting = []


def _caller(client_factory: Callable[[], Client], key: str, journal: str, calls: int):
    def run(frames):
        context, client = TaskContext.get(), client_factory()
        written = Journal(journal, context.partitionId() if context else 0, calls)
        try:
            for pdf in frames:
                out, errors = [], []
                for request, request_id, known in zip(pdf["request"], pdf["request_id"], pdf["known"]):
                    answer, error = known if isinstance(known, str) else written.answers.get(request_id), None
                    if answer is None:
                        try:
                            if (answer := client(request, request_id)) is not None:
                                written.add(request_id, answer)
                        except Exception as failure:
                            error = f"{type(failure).__name__}: {failure}"
                    out.append(answer)
                    errors.append(error)
                yield pdf[[key, "request_id"]].assign(response=out, error=errors)
        finally:
            written.close()

    return run


def journaled_answers(spark: SparkSession, journal: str) -> DataFrame:
    """``request_id`` and its answer (``known``) from all runs below ``journal``."""
    rows = spark.read.schema("request_id string, response string").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").json(journal)
    return rows.groupBy("request_id").agg(F.min("response").alias("known"))


def classify_paragraphs(requests: DataFrame, client_factory: Callable[[], Client], journal: str,
                        workers: int | None = None, key: str = "id_paragraph", calls_per_file: int = 20) -> DataFrame:
    """``(key, request_id, response, error)``: the raw response of one model
    call per request; where the call failed, NULL and what went wrong.

    ``client_factory`` runs once per task and returns ``client(request_json,
    request_id) -> response_json``. ``workers`` bounds concurrent calls by
    the number of partitions. ``journal`` is a shared folder that keeps the answers:
    requests answered there aren't sent again, and a lost task loses the answers of its
    last ``calls_per_file`` calls at most. Save the result before using it twice.
    """
    spark = requests.sparkSession
    ship_package(spark)
    folder = f"{journal.rstrip('/')}/run={uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    df = requests.select(key, "request", "request_id").join(journaled_answers(spark, journal), "request_id", "left")
    df = df.repartition(workers) if workers else df
    schema = StructType([
        requests.schema[key], StructField("request_id", StringType()), StructField("response", StringType()), StructField("error", StringType()),
    ])
    return df.select(key, "request", "request_id", "known").mapInPandas(_caller(client_factory, key, folder, calls_per_file), schema)


def require_answers(responses: DataFrame) -> DataFrame:
    """The saved ``responses``. Raises if every call failed, as a wrong key or
    address would make them: such a table isn't an answer."""
    calls, answers, error = responses.agg(F.count("*"), F.count("response"), F.min("error")).first()
    if calls and not answers:
        raise RuntimeError(f"all {calls} model calls failed, such as with {error}")
    return responses
