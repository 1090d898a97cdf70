"""Jobs that write to a workspace: the four training stages and related table maintenance."""
