from ledgerfold.cli import main

raise SystemExit(main())
