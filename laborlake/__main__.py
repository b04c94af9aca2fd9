from laborlake.cli import main

main()
