"""Folder operations on any file system the Spark session is configured for."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, for listings and small control files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = self._hadoop_class("Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The glob-escaped path for Spark's readers, which would otherwise treat brackets and asterisks as wildcards."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def create(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        if not self.exists():
            self._files.mkdirs(self._to_path(self.path))
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._to_path(self.path))
        )
        return sorted(name for name in child_names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a new text file. An existing file is never overwritten."""
        temp_path = self._to_path(f"{self.path}/.{uuid.uuid4().hex}")
        target_path = self._to_path(f"{self.path}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, whose parent must exist. An existing target is never overwritten."""
        if target.exists() or not self._files.rename(
            self._to_path(self.path), self._to_path(target.path)
        ):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def share_with(self, groups: Sequence[str]) -> bool:
        """Grant ``groups`` read access to the folder and deny access to everyone else except its owner.

        Uses ACLs where supported and falls back to the folder's group and mode, which allow only
        one group. Returns False if the file system did not apply the change, as with object stores.
        """
        path = self._to_path(self.create().path)
        if self._files.hasPathCapability(path, "fs.capability.paths.acls"):
            reader_entries = [
                f"{scope}group:{group}:r-x"
                for group in groups
                for scope in ("", "default:")
            ]
            acl_entries = ["user::rwx", "group::---", "other::---", *reader_entries]
            self._files.setAcl(
                path,
                self._hadoop_class("permission.AclEntry").parseAclSpec(
                    ",".join(acl_entries), True
                ),
            )
            return True
        group_assigned = len(groups) == 1 and self._set_group(path, groups[0])
        mode = self._hadoop_class("permission.FsPermission")(
            "750" if group_assigned else "700"
        )
        self._files.setPermission(path, mode)
        return (group_assigned or not groups) and self._files.getFileStatus(
            path
        ).getPermission().equals(mode)

    def access_of(self, group: str) -> str:
        """Return a group's access level under the folder's stored permissions: ``none``, ``read`` or ``write``."""
        path = self._to_path(self.path)
        status = self._files.getFileStatus(path)
        mode = status.getPermission()
        action = (
            mode.getGroupAction()
            if status.getGroup() == group
            else mode.getOtherAction()
        )
        if self._files.hasPathCapability(path, "fs.capability.paths.acls"):
            acl = self._files.getAclStatus(path)
            for entry in acl.getEntries():
                if (
                    entry.toString().startswith("group:")
                    and (entry.getName() or status.getGroup()) == group
                ):
                    action = acl.getEffectivePermission(entry)
        fs_action = self._hadoop_class("permission.FsAction")
        return (
            "write"
            if action.implies(fs_action.WRITE)
            else "read" if action.implies(fs_action.READ_EXECUTE) else "none"
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def _set_group(self, path: JavaObject, group: str) -> bool:
        """Set the owning group. Returns False if the group is unknown to the host or the job's user is not a member."""
        try:
            self._files.setOwner(path, None, group)
        except Py4JJavaError:
            return False
        return True

    def _hadoop_class(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
