from licentia.cli import main

raise SystemExit(main())
