"""Child process for the delivery retry test: a session whose tasks may be retried."""

import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlake.reports.delivery import FileChannel, FileChannelFactory, deliver_frames


class FailingOnceFactory(FileChannelFactory):
    """Channels whose first attempt of partition 1 fails after sending a frame, as a lost executor would."""

    def __call__(self, partition_id, attempt):
        channel = FileChannel(self.folder, partition_id, attempt)
        if partition_id == 1 and attempt == 0:
            original = channel.send
            sent = []

            def send(text):
                original(text)
                sent.append(text)
                if len(sent) == 3:
                    with open(os.path.join(os.path.dirname(self.folder), "failed-once"), "w") as marker:
                        marker.write("partition 1, attempt 0")
                    raise RuntimeError("connection lost")

            channel.send = send
        return channel


def main(outbox: str) -> None:
    spark = (
        SparkSession.builder.master("local[2,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    frames = spark.range(0, 40, numPartitions=4).select(F.col("id").cast("string").alias("frame"))
    total = deliver_frames(frames, FailingOnceFactory(outbox))
    print(f"delivered {total}")
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
    sys.stdout.flush()
    os._exit(0)
