"""Pipeline jobs. Each reads upstream outputs from a workspace, writes its own output there and logs its counts."""
