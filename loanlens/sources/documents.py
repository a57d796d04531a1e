"""Write small text documents that other tools look up by file name."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from loanlens.sources.files import Folder


def write_documents(
    df: DataFrame, name_col: Column, text_col: Column, folder: Folder
) -> None:
    """Write one file per row, overwriting files with the same name and leaving others untouched.

    File names must be unique. Executors write all documents in a single job; each is then
    renamed into place, so readers never see a partially written file.
    """
    documents = df.select(name_col.alias("name"), text_col.alias("text"))
    with folder.staging() as staging:
        documents.write.mode("append").partitionBy("name").text(
            f"{folder.path}/{staging}"
        )
        for entry in folder.names(staging):
            if not entry.startswith("name="):
                continue
            partition = f"{staging}/{entry}"
            (part_file,) = (
                file for file in folder.names(partition) if file.startswith("part-")
            )
            folder.rename(
                f"{partition}/{part_file}", unquote(entry.removeprefix("name="))
            )
