from custlake.cli import main

main()
